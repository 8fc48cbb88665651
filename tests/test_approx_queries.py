"""Approximate queries stay within their stated error of the exact ones."""

from __future__ import annotations

import pytest

from basketlens.plans import from_folder as q
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def test_approx_vip_threshold_rank_bound(spark, folder):
    exact = q.customer_ltv(spark, folder).select("order_value").toPandas()["order_value"]
    got = q.approx_vip_threshold(spark, folder).first()
    n = len(exact)
    assert got.customers == n
    ranks = exact.rank(method="min"), exact.rank(method="max")
    hits = exact == got.vip_threshold
    assert hits.any()
    lo, hi = ranks[0][hits].min(), ranks[1][hits].max()
    target = 0.75 * n
    assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)


def test_approx_ltv_tiers_differ_only_near_edges(spark, folder):
    exact = q.customer_ltv(spark, folder).toPandas().set_index("customer_id")
    approx = q.approx_ltv_tiers(spark, folder).toPandas().set_index("customer_id")
    assert list(approx.columns) == list(exact.columns)
    n = len(exact)
    lo = exact["CLV_Score"].rank(method="min")
    hi = exact["CLV_Score"].rank(method="max")
    for edge in (n / 3, 2 * n / 3):
        near = (lo <= edge + 0.01 * n) & (hi >= edge - 0.01 * n)
        exact.loc[near, "near"] = True
    near = exact.get("near", False) == True  # noqa: E712
    differ = approx["CLV_Category"] != exact["CLV_Category"]
    assert not (differ & ~near).any()
    order = approx["CLV_Category"].map({"Low": 0, "Medium": 1, "High": 2})
    assert order[approx["CLV_Score"].sort_values(kind="stable").index].is_monotonic_increasing


def test_approx_rfm_score_within_bound(spark, folder):
    exact = q.rfm_segmentation(spark, folder).toPandas().set_index("customer_id")
    approx = q.approx_rfm_score(spark, folder).toPandas().set_index("customer_id")
    n = len(exact)
    assert (approx[["Recency", "Frequency", "Monetary", "Segment"]] == exact[["Recency", "Frequency", "Monetary", "Segment"]]).all().all()
    assert (approx["RFM_Score"] - exact["RFM_Score"]).abs().max() <= 0.03 * n
    same = approx.groupby(["Recency", "Frequency", "Monetary"])["RFM_Score"].nunique()
    assert (same == 1).all()
