"""People with several customer numbers, and sales forecasts held against what was sold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketlens.plans import cleaning, people, sales_forecast
from tests.conftest import data_dir

#: Made-up customer rows.
SCHEMA = "customer_id long, gender string, age double, city string, loyalty_score double, email string, signup_at timestamp_ntz"


def test_long_chains_are_one_person(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    # Number i shares an email with number i + 1, written in another way.
    chain = [(i, "F", None, None, 1.0, f"p{i // 2}@example.test", day(i)) for i in range(1, 60)]
    chain += [(i, None, 30.0, "Oslo" if i == 1 else None, None, f" P{(i + 1) // 2}@Example.test\t", day(100 - i)) for i in range(1, 60)]
    alone = [(None, "M", None, None, None, "", day(0)), (None, "M", None, None, None, None, day(0)), (77, None, None, None, None, " ", day(0))]
    rows = spark.createDataFrame(chain + alone + alone[:1], SCHEMA)
    persons, owners = people.resolve_customers(rows)
    got = sorted((r[:3] for r in persons.collect()), key=str)
    assert got == sorted([(1, 118, 59), (None, 1, 0), (None, 1, 0), (77, 1, 1)], key=str)
    first = persons.where("customer_id = 1").first()
    assert (first.gender, first.age, first.city, first.loyalty_score) == ("F", 30.0, "Oslo", 1.0)
    assert {tuple(r) for r in owners.collect()} == {(i, 1) for i in range(1, 60)} | {(77, 77)}
    assert people.resolve_customers(rows.where("false"))[0].count() == 0


def test_forecast_is_close_to_what_was_sold_and_ignores_later_orders(spark):
    clean = cleaning.clean_orders(spark.read.parquet(f"{data_dir('sf0.1')}/purchases.parquet"))
    clean = clean.select("product_category", "order_date").cache()
    made = sales_forecast.sales_forecast(clean)
    latest = clean.agg(F.max("order_date")).first()[0]
    day = latest - dt.timedelta(days=91)
    sold, before = {}, {}
    for row in clean.where(F.col("order_date") > F.lit(day - dt.timedelta(days=91)).cast("timestamp_ntz")).collect():
        week = -((day - row.order_date) // dt.timedelta(days=7))
        if week > 0:
            sold[row.product_category, week] = sold.get((row.product_category, week), 0) + 1
        else:
            before[row.product_category] = before.get(row.product_category, 0) + 1
    rows = made.collect()
    assert len(rows) == len({r[:2] for r in rows}) == 13 * len({r.product_category for r in rows}) > 0
    miss = sum(abs(r.orders - sold.get(r[:2], 0)) for r in rows)
    plain = sum(abs(before.get(r.product_category, 0) / 13 - sold.get(r[:2], 0)) for r in rows)
    assert min(r.orders for r in rows) >= 0 and miss <= 1.1 * plain

    end = clean.where(F.col("order_date") == F.lit(latest).cast("timestamp_ntz")).limit(1)
    known = clean.where(F.col("order_date") <= F.lit(day).cast("timestamp_ntz")).unionByName(end)
    assert {tuple(r) for r in sales_forecast.sales_forecast(known).collect()} == {tuple(r) for r in rows}


def test_forecast_without_orders(spark):
    none = spark.createDataFrame([], "product_category string, order_date timestamp_ntz")
    assert sales_forecast.sales_forecast(none).count() == 0
