"""Exact distributed ranks, quantiles and thirds against brute force."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from basketlens.operators import ValuePositions, approx_average_rank
from basketlens.operators.ranking import approx_tiers


def _positions(spark, values, slices=4):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    return df, ValuePositions(df, "v", slices=slices)


def _per_row(df, vp, **cols):
    return [tuple(r) for r in vp.attach(df, **cols).orderBy("v").collect()]


def test_average_rank_shares_ties(spark):
    df, vp = _positions(spark, [10.0, 20.0, 20.0, 30.0])
    assert [r[1] for r in _per_row(df, vp, rank=vp.average_rank())] == [1.0, 2.5, 2.5, 4.0]
    assert [r[1] for r in _per_row(df, vp, rank=vp.average_rank(ascending=False))] == [4.0, 2.5, 2.5, 1.0]


def test_quantile_interpolates(spark):
    _, vp = _positions(spark, [1.0, 2.0, 3.0, 4.0])
    assert vp.quantile(0.75).first()[0] == 3.25
    assert vp.quantile(0.5).first()[0] == 2.5


def test_tiers_and_ties(spark):
    df, vp = _positions(spark, [1.0, 2.0, 3.0, 4.0, 5.0])
    assert [r[1] for r in _per_row(df, vp, t=vp.tier())] == ["Low", "Low", "Medium", "High", "High"]
    df, vp = _positions(spark, [1.0, 2.0, 2.0, 2.0, 5.0, 6.0])
    assert [r[1] for r in _per_row(df, vp, t=vp.tier())] == ["Low"] * 4 + ["High"] * 2


def test_nulls_are_not_ranked(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "v double")
    vp = ValuePositions(df, "v", slices=2)
    assert vp.n == 2
    got = sorted((r.v is None, r.rank) for r in vp.attach(df, rank=vp.average_rank()).collect())
    assert got == [(False, 1.0), (False, 2.0), (True, None)]


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_matches_brute_force_on_random_values(spark, slices):
    rng = random.Random(slices)
    values = [float(rng.randint(0, 40)) for _ in range(500)] + [rng.random() * 100 for _ in range(300)]
    df, vp = _positions(spark, values, slices=slices)
    got = vp.attach(df, rank=vp.average_rank(), t=vp.tier()).toPandas().sort_values(["v", "rank"])
    s = pd.Series(values)
    want_rank = sorted(zip(values, s.rank(method="average")))
    assert [round(r, 6) for r in got["rank"]] == [round(r, 6) for _, r in want_rank]
    q1, q2 = s.quantile(1 / 3), s.quantile(2 / 3)
    want_tier = sorted((v, "Low" if v <= q1 else "Medium" if v <= q2 else "High") for v in values)
    assert list(got["t"]) == [t for _, t in want_tier]
    for p in (0.0, 0.25, 0.5, 0.75, 1.0):
        assert vp.quantile(p).first()[0] == pytest.approx(s.quantile(p))


def test_approx_rank_within_stated_error(spark):
    rng = random.Random(7)
    values = [float(rng.randint(0, 300)) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select("v", approx_average_rank(df, "v").alias("r")).toPandas()
    exact = pd.Series(values).rank(method="average")
    err = (got.sort_values("v")["r"].to_numpy() - exact.sort_values().to_numpy())
    assert abs(err).max() <= 0.01 * len(values)
    # equal values share a rank and ranks never decrease with the value
    per_value = got.groupby("v")["r"].nunique()
    assert (per_value == 1).all()
    assert got.sort_values("v")["r"].is_monotonic_increasing


def test_approx_tiers_keep_order(spark):
    values = [float(v) for v in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = approx_tiers(df, "v").orderBy("v").toPandas()
    order = {"Low": 0, "Medium": 1, "High": 2}
    assert got["tier"].map(order).is_monotonic_increasing
    exact = ["Low" if v <= 99.667 else "Medium" if v <= 199.333 else "High" for v in values]
    near = [abs(i + 1 - 100) <= 4 or abs(i + 1 - 200) <= 4 for i in range(300)]
    assert all(g == e or n for g, e, n in zip(got["tier"], exact, near))
