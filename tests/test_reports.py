"""Reports on hand-made cleaned tables, and laws that tie the reports together."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens.plans import cleaning, reports
from basketlens.sources.tables import read_raw_tables
from tests.conftest import data_dir

ORDER_DDL = "order_id long, customer_id long, order_date timestamp_ntz, product_category string, order_value double"
CUSTOMER_DDL = "customer_id long, gender string, age long, city string, loyalty_score double"
REVIEW_DDL = "review_id long, customer_id long, product_id long, rating double, review_text string"
T0 = dt.datetime(2025, 9, 26, 18, 0, 0)


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_DDL)


def _days_before(days, hours=0):
    return T0 - dt.timedelta(days=days, hours=hours)


def test_segment_boundaries(spark):
    # (Recency, Frequency) pairs from the segment rules' edge cases; customer 1 spends the most.
    cases = {1: (5, 9), 2: (59, 2), 3: (59, 1), 4: (60, 2), 5: (90, 1), 6: (91, 9)}
    rows, oid = [(0, 99, T0, "x", 1.0)], 1
    for cid, (rec, freq) in cases.items():
        for i in range(freq):
            rows.append((oid, cid, _days_before(rec + (5 if i else 0)) if i else _days_before(rec), "x",
                         1000.0 if cid == 1 else 1.0))
            oid += 1
    out = {r.customer_id: r for r in reports.rfm_segmentation(_orders(spark, rows)).collect()}
    assert [out[c].Segment for c in range(1, 7)] == ["Loyal", "Loyal", "Regular", "Regular", "Regular", "Lost"]
    vip = {r.customer_id: r.Segment for r in reports.rfm_segmentation(_orders(spark, rows), vip_first=True).collect()}
    assert vip[1] == "VIP" and vip[2] == "Loyal"
    n = len(out)
    assert sum(r.RFM_Score for r in out.values()) == pytest.approx(3 * n * (n + 1) / 2)


def test_churn_boundary(spark):
    rows = [(1, 1, T0, "x", 1.0), (2, 2, _days_before(90, 23), "x", 1.0), (3, 3, _days_before(91), "x", 1.0)]
    out = {r.customer_id: (r.Days_Since_Last_Order, r.Status) for r in reports.churn_status(_orders(spark, rows)).collect()}
    assert out == {1: (0, "Active"), 2: (90, "Active"), 3: (91, "Inactive")}


def test_fan_out_counts_pairs(spark):
    orders = _orders(spark, [(1, 1, T0, "x", 10.0), (2, 1, T0, "x", 20.0), (3, 1, T0, "x", 30.0), (4, 2, T0, "x", 5.0)])
    reviews = spark.createDataFrame([(1, 1, 1, 5.0, "a"), (2, 1, 1, 5.0, "b"), (3, 3, 1, 4.0, "c")], REVIEW_DDL)
    customers = spark.createDataFrame([(1, "Male", 30, "A", 1.0), (2, "Male", 30, "A", 1.0)], CUSTOMER_DDL)
    out = [tuple(r) for r in reports.rating_insights(reviews, orders, customers).collect()]
    assert out == [(5.0, 20.0, 6)]
    twice = customers.unionByName(customers.where("customer_id = 1"))
    assert [tuple(r) for r in reports.rating_insights(reviews, orders, twice).collect()] == [(5.0, 20.0, 12)]


def test_non_buyer_counts_in_loyalty_mean(spark):
    customers = spark.createDataFrame([(1, "Male", 30, "A", 5.0), (2, "Male", 30, "A", 5.0)], CUSTOMER_DDL)
    orders = _orders(spark, [(1, 1, T0, "x", 100.0)])
    out = [tuple(r) for r in reports.loyalty_levels(customers, orders).collect()]
    assert out == [(5.0, 50.0, "Low")]


def test_dense_grid(spark):
    customers = spark.createDataFrame(
        [(1, "Male", 30, "A", 1.0), (2, "Female", 70, "B", 1.0), (3, "Female", 110, "C", 1.0)], CUSTOMER_DDL
    )
    orders = _orders(spark, [(1, 1, T0, "x", 10.0), (2, 2, T0, "x", 5.0), (3, 3, T0, "x", 7.0), (4, 9, T0, "x", 1.0)])
    detailed = reports.demographics_detailed(customers, orders).collect()
    assert len(detailed) == 4 * 2 * 3
    assert sum(1 for r in detailed if r.order_value == 0) == 22
    summary = [tuple(r) for r in reports.demographics_summary(customers, orders).collect()]
    assert summary == [("Young", 0.0, 0.0), ("Adult", 10.0, 66.67), ("Middle-aged", 0.0, 0.0), ("Senior", 5.0, 33.33)]


def test_shares_are_null_for_zero_total(spark):
    orders = _orders(spark, [(1, 1, T0, "a", 5.0), (2, 1, T0, "b", -5.0)])
    assert [r.Percent_of_Total for r in reports.top_categories(orders).collect()] == [None, None]


@pytest.fixture(scope="module")
def cleaned(spark):
    raw = read_raw_tables(spark, data_dir("odd"))
    return {k: v.cache() for k, v in cleaning.clean_dataset(raw).items()}


def test_report_laws(cleaned):
    orders = cleaned["orders"]
    rfm = reports.rfm_segmentation(orders)
    total_rfm = rfm.agg(F.sum("Monetary")).first()[0]
    total_cat = reports.top_categories(orders).agg(F.sum("order_value")).first()[0]
    total_ltv = reports.customer_ltv(orders).agg(F.sum("order_value")).first()[0]
    assert total_rfm == pytest.approx(total_cat) and total_cat == pytest.approx(total_ltv)
    lost = {r.customer_id for r in rfm.where("Segment = 'Lost'").collect()}
    inactive = {r.customer_id for r in reports.churn_status(orders).where("Status = 'Inactive'").collect()}
    assert lost == inactive
    n = rfm.count()
    assert rfm.agg(F.sum("RFM_Score")).first()[0] == pytest.approx(3 * n * (n + 1) / 2)
    detailed = reports.demographics_detailed(cleaned["customers"], orders).groupBy("Age_Group").agg(F.sum("order_value").alias("v"))
    summary = {r.Age_Group: r.order_value for r in reports.demographics_summary(cleaned["customers"], orders).collect()}
    for r in detailed.collect():
        assert r.v == pytest.approx(summary[r.Age_Group])


def test_same_result_for_any_partitioning(spark, cleaned):
    orders = cleaned["orders"]
    a = sorted(tuple(r) for r in reports.rfm_segmentation(orders).collect())
    b = sorted(tuple(r) for r in reports.rfm_segmentation(orders.repartition(13)).collect())
    assert a == b


def test_rows_come_out_in_report_order(cleaned):
    cats = [r.order_value for r in reports.top_categories(cleaned["orders"]).collect()]
    assert cats == sorted(cats, reverse=True)
    groups = [r.Age_Group for r in reports.demographics_summary(cleaned["customers"], cleaned["orders"]).collect()]
    assert groups == ["Young", "Adult", "Middle-aged", "Senior"]
    ids = [r.customer_id for r in reports.churn_status(cleaned["orders"]).collect()]
    assert ids == sorted(ids)
