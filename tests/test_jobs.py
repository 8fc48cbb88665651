"""The preparation and reporting jobs: saved tables, CSV text and resumed runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketlens.plans import cleaning, jobs, reports
from basketlens.sinks.csv import export_csv, read_csv_text
from basketlens.sources.tables import read_raw_tables, scan_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw_tables(spark, data_dir("odd"))


def test_clean_and_save_round_trip(spark, raw, out_dir):
    sizes = {r.table: (r.rows, r.columns) for r in jobs.clean_and_save(spark, raw, out_dir).collect()}
    assert {k: v[1] for k, v in sizes.items()} == {"customers": 7, "products": 5, "orders": 8, "reviews": 6}
    orders = scan_table(spark, out_dir, "orders")
    expected = cleaning.clean_orders(raw["orders"])
    assert [(f.name, f.dataType) for f in orders.schema] == [(f.name, f.dataType) for f in expected.schema]
    assert orders.exceptAll(expected).count() == 0 and expected.exceptAll(orders).count() == 0
    rejected = spark.read.parquet(f"{out_dir}/rejected_orders")
    assert rejected.count() + orders.count() == raw["orders"].dropDuplicates().count()
    again = {r.table: (r.rows, r.columns) for r in jobs.clean_and_save(spark, raw, out_dir).collect()}
    assert again == sizes


def test_clean_and_save_stops_on_missing_columns(spark, raw, out_dir):
    broken = dict(raw, orders=raw["orders"].drop("order_date"))
    with pytest.raises(ValueError, match="orders.order_date"):
        jobs.clean_and_save(spark, broken, out_dir)
    assert os.listdir(out_dir) == []


def test_save_dataset_confirms_round_trip(spark, raw, out_dir):
    cleaned = cleaning.clean_dataset(raw)
    out = {r.table: (r.rows, r.same) for r in jobs.save_dataset(spark, cleaned, out_dir).collect()}
    assert all(same for _, same in out.values())
    assert out["orders"][0] == cleaned["orders"].count()


def test_csv_text_quoting_and_numbers(spark, out_dir):
    # Made-up category names that exercise quoting: commas, quotes, line breaks, outer spaces.
    rows = [(" spaced ", 12345678.9), ('say "hi"', 0.5), ("a,b", None), ("two\nlines", -0.01)]
    df = spark.createDataFrame(rows, "product_category string, order_value double")
    path = export_csv(df, f"{out_dir}/report")
    back = sorted(tuple(r) for r in read_csv_text(spark, path, df.columns).collect())
    assert back == sorted([(" spaced ", "12345678.9"), ('say "hi"', "0.5"), ("a,b", None), ("two\nlines", "-0.01")])
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert '"say ""hi"""' in text and "product_category,order_value" in text and "E7" not in text


def test_run_all_reports_writes_each_report(spark, raw, out_dir):
    cleaned = {k: v.cache() for k, v in cleaning.clean_dataset(raw).items()}
    out = {r.report: r.rows for r in jobs.run_all_reports(spark, cleaned, out_dir).collect()}
    assert list(out) == [name for name, _ in jobs.REPORTS]
    assert out["02_top_categories"] == reports.top_categories(cleaned["orders"]).count()
    assert out["07_churn_analysis"] == reports.churn_status(cleaned["orders"]).count()
    seg = read_csv_text(spark, f"{out_dir}/01_customer_segmentation", ["customer_id", "Recency", "Frequency", "Monetary", "Segment", "RFM_Score"])
    assert seg.count() == out["01_customer_segmentation"]


def _rows(spark, out_dir, name):
    path = f"{out_dir}/{name}"
    return read_csv_text(spark, path, ["first"]).where("first not in ('customer_id', 'product_category', 'Age_Group', 'loyalty_score', 'rating')").count()


def test_resume_finds_missing_reports_and_those_of_another_run(spark, raw, out_dir):
    cleaned = {k: v.cache() for k, v in cleaning.clean_dataset(raw).items()}
    first = {r.report: r.rows for r in jobs.resume_reports(spark, cleaned, out_dir, "inputs-a").collect()}
    # A stopped run: one report lost its completion marker.
    os.remove(f"{out_dir}/06_customer_ltv/_SUCCESS")
    files = set(os.listdir(f"{out_dir}/02_top_categories"))
    again = {r.report: r.rows for r in jobs.resume_reports(spark, cleaned, out_dir, "inputs-a").collect()}
    assert again == first and set(os.listdir(f"{out_dir}/02_top_categories")) == files
    # Other inputs were reported into the same folder in between.
    fewer = dict(cleaned, orders=cleaned["orders"].where("customer_id % 2 = 0"))
    jobs.run_all_reports(spark, fewer, out_dir)
    assert _rows(spark, out_dir, "07_churn_analysis") < first["07_churn_analysis"]
    jobs.resume_reports(spark, cleaned, out_dir, "inputs-a").collect()
    assert {name: _rows(spark, out_dir, name) for name in first} == first


def test_fingerprint_follows_the_files(spark, out_dir):
    first, second = f"{out_dir}/first", f"{out_dir}/second"
    for path in (first, second):
        spark.range(50).withColumn("part", F.col("id") % 3).write.partitionBy("part").parquet(path)
    before = jobs.files_fingerprint(spark, [first, second])
    assert jobs.files_fingerprint(spark, [second, first]) == before != jobs.files_fingerprint(spark, [first])
    spark.range(1).withColumn("part", F.lit(1)).write.mode("append").partitionBy("part").parquet(second)
    assert jobs.files_fingerprint(spark, [first, second]) != before


def test_csv_keeps_digits_times_and_empty_texts(spark, out_dir):
    rows = [("", 1e-12), (None, 1 / 3), ("x", 1e30), ("y", -0.0), ("z", 1200.0)]
    df = spark.createDataFrame(rows, "name string, value double").withColumn(
        "at", F.expr("timestamp_ntz'2025-01-02 03:04:05.000006'")
    )
    path = export_csv(df.repartition(3), f"{out_dir}/report")
    back = {r.name: r.value for r in read_csv_text(spark, path, df.columns).collect()}
    assert back == {"": "0.000000000001", None: "0.3333333333333333", "x": "1.0E30", "y": "0", "z": "1200"}
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.startswith("name,value,at\n") and text.count("name,value") == 1 and text.count("05.000006") == 5


def test_reports_share_the_spend_of_each_customer(spark):
    people = [(1, "Male", 30.0, "Oslo", 5), (1, "Male", 31.0, "Oslo", 5), (2, "Female", 50.0, "Rome", 7), (None, "Other", 20.0, "Rome", 7), (3, None, None, None, None)]
    customers = spark.createDataFrame(people, "customer_id long, gender string, age double, city string, loyalty_score int")
    sold = [(1, "Toys", 10.25), (1, "Toys", 10.25), (None, "Books", 3.0), (9, "Books", 4.0), (2, None, None)]
    orders = spark.createDataFrame(sold, "customer_id long, product_category string, order_value double")
    orders = orders.withColumn("order_date", F.lit("2024-05-01 10:00:00").cast("timestamp_ntz"))
    reviews = spark.createDataFrame([(1, 4.0), (1, 4.0), (2, 3.5), (None, 1.0), (9, None)], "customer_id long, rating double")
    expected = {
        "03_customer_demographics_detailed": reports.demographics_detailed(customers, orders),
        "03_customer_demographics_summary": reports.demographics_summary(customers, orders),
        "04_customer_loyalty": reports.loyalty_levels(customers, orders),
        "05_review_rating_insights": reports.rating_insights(reviews, orders, customers),
    }
    tables = jobs._cache_tables({"customers": customers, "orders": orders, "reviews": reviews})
    # The orders are added up per customer before: only the revenue by category reads them again.
    without_orders = {k: v for k, v in tables.items() if k != "orders"}
    try:
        for name, build in jobs.REPORTS:
            if name in expected:
                assert sorted(map(str, build(without_orders).collect())) == sorted(map(str, expected[name].collect()))
            elif name != "02_top_categories":
                build(without_orders)
    finally:
        for df in tables.values():
            df.unpersist()
