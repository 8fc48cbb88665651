"""Reports over time, with one customer who places a third of all orders; the orders are made up."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from itertools import pairwise

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from basketlens.plans import churn_forecast as forecast
from basketlens.plans import cleaning, customer_history, jobs, reports
from tests.conftest import data_dir

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def orders(spark):
    rng = random.Random(51)
    rows = []
    for i in range(3000):
        customer = 7 if i % 3 == 0 else rng.randrange(60)
        when = START + dt.timedelta(seconds=rng.randrange(500) * 3600 * rng.choice([1, 24]))
        rows.append((rng.choice([0, i, i, i]), customer, when, "Toys", rng.randrange(10_000) / 100))
    rows += rng.choices(rows, k=300)
    return spark.createDataFrame(rows, "order_id long, customer_id long, order_date timestamp_ntz, product_category string, order_value double").cache()


def test_median_interval_equals_sorting_each_customers_orders(orders):
    times = {}
    seen = set()
    for row in orders.collect():
        if row.order_id == 0 or tuple(row[:3]) not in seen:
            seen.add(tuple(row[:3]))
            times.setdefault(row.customer_id, []).append(row.order_date)
    expected = {c: (len(t), statistics.median((b - a).days for a, b in pairwise(sorted(t))) if len(t) > 1 else None) for c, t in times.items()}
    assert {r[0]: (r[1], r[2]) for r in customer_history.repeat_purchase_interval(orders).collect()} == expected


def test_segment_changes_add_up(orders):
    moved = customer_history.segment_migration(orders).cache()
    last = moved.agg(F.max("month")).first()[0]
    now = {r[0]: r[1] for r in moved.where(F.col("month") == last).groupBy("to_segment").agg(F.sum("customers")).collect()}
    assert now == {r[0]: r[1] for r in reports.rfm_segmentation(orders).groupBy("Segment").count().collect()}
    new = moved.where("from_segment = 'New'").agg(F.sum("customers")).first()[0]
    assert new == sum(now.values())


def _auc(rows, score):
    ranked = sorted((score(r), r.Status) for r in rows)
    wins = active = ties = 0
    from itertools import groupby

    for _, group in groupby(ranked, key=lambda r: r[0]):
        states = [s for _, s in group]
        lost = states.count("Inactive")
        wins += lost * active
        ties += lost * (len(states) - lost)
        active += len(states) - lost
    return (wins + ties / 2) / (active * sum(r.Status == "Inactive" for r in rows))


def test_forecast_beats_counting_orders_and_ignores_what_came_later(spark, tmp_path):
    clean = cleaning.clean_orders(spark.read.parquet(f"{data_dir('sf0.1')}/purchases.parquet")).cache()
    latest = clean.agg(F.max("order_date")).first()[0]
    day = latest - dt.timedelta(days=forecast.HORIZON)
    known = clean.where(F.col("order_date") <= F.lit(day).cast("timestamp_ntz"))
    counts = known.groupBy("customer_id").agg(F.count("*").alias("n"))
    made = forecast.churn_forecast(clean, str(tmp_path / "model")).cache()
    rows = made.join(counts, "customer_id").join(reports.churn_status(clean), "customer_id").collect()
    assert len(rows) == counts.count() == made.count()
    assert _auc(rows, lambda r: r.churn_probability) > _auc(rows, lambda r: -r.n) - 0.02
    lost = sum(r.Status == "Inactive" for r in rows) / len(rows)
    assert abs(sum(r.churn_probability for r in rows) / len(rows) - lost) < 0.1
    assert (tmp_path / "model" / "metadata").exists()

    later = clean.where(F.col("order_date") == F.lit(latest).cast("timestamp_ntz")).limit(1)
    again = forecast.churn_forecast(known.unionByName(later), str(tmp_path / "model"))
    both = made.join(again.withColumnRenamed("churn_probability", "again"), "customer_id")
    assert both.count() == len(rows) and both.where("abs(churn_probability - again) > 1e-6").isEmpty()


def test_forecast_in_a_session_that_has_observed_metrics(spark, tmp_path):
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get["rows"] == 3
    clean = cleaning.clean_orders(spark.read.parquet(f"{data_dir('sf0.001')}/purchases.parquet"))
    rows = forecast.churn_forecast(clean, str(tmp_path / "model")).collect()
    assert rows and all(0 <= r.churn_probability <= 1 for r in rows)


def test_forecast_without_known_outcomes(spark, orders, tmp_path):
    few = orders.where(F.col("order_date") < F.lit(START + dt.timedelta(days=3)).cast("timestamp_ntz"))
    assert forecast.churn_forecast(few, str(tmp_path / "model")).count() == 0


def test_recovered_orders_are_added_once(spark, out_dir):
    raw = spark.read.parquet(f"{data_dir('odd')}/purchases.parquet")
    jobs.clean_and_save(spark, {"orders": raw}, out_dir)
    before = jobs.complete_orders(spark, out_dir).count()
    for _ in range(2):
        recovered = jobs.reprocess_rejected_orders(spark, raw, out_dir, ["dd/MM/yyyy", "MM/dd/yyyy"]).count()
        assert jobs.complete_orders(spark, out_dir).count() == before + recovered
        left = spark.read.parquet(f"{out_dir}/rejected_orders_left").count()
        assert recovered > 0 and recovered + left == spark.read.parquet(f"{out_dir}/rejected_orders").count()
    assert jobs.reprocess_rejected_orders(spark, raw, out_dir, []).count() == 0
