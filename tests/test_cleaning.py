"""Cleaning rule sets on hand-made sheets with the awkward cases in them."""

from __future__ import annotations

import datetime as dt

from basketlens.plans import cleaning

CUSTOMER_DDL = "customer_id long, gender string, age double, city string, loyalty_score double"


def test_median_age_includes_rejected_rows(spark):
    rows = [(1, "Male", -5.0, "A", 1.0), (2, "Male", 20.0, "A", 1.0), (3, "Male", 31.0, "A", 1.0),
            (4, "Male", 40.0, "A", 1.0), (5, "Male", None, "A", 1.0)]
    out = cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMER_DDL))
    assert sorted(r.age for r in out.collect()) == [20, 25, 31, 40]
    rejected = cleaning.rejected_customers(spark.createDataFrame(rows, CUSTOMER_DDL)).collect()
    assert [(r.customer_id, r.age_used, r.reason) for r in rejected] == [(1, -5, "age_out_of_range")]


def test_truncate_then_filter_ages(spark):
    rows = [(1, "Male", 0.9, "A", 1.0), (2, "Male", 1.0, "A", 1.0), (3, "Male", 120.9, "A", 1.0),
            (4, "Male", 121.0, "A", 1.0)]
    out = cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMER_DDL))
    assert sorted(r.age for r in out.collect()) == [1, 120]


def test_deduplicate_once_on_raw_values(spark):
    rows = [(1, "Male", 30.0, "A", 1.0), (1, "Male", 30.0, "A", 1.0), (1, "male", 30.0, "A", 1.0)]
    out = cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMER_DDL)).collect()
    assert [(r.customer_id, r.gender) for r in out] == [(1, "Male"), (1, "Male")]


def test_null_id_gender_city_defaults_and_loyalty_mean(spark):
    rows = [(None, None, 30.0, None, None), (2, "x", 30.0, "B", 10.0), (3, "F", 30.0, "C", 20.05)]
    out = {r.customer_id: r for r in cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMER_DDL)).collect()}
    assert out[0].gender == "Unknown" and out[0].city == "Unknown"
    assert out[0].loyalty_score == 15.0
    # 20.05 * 10 is 200.4999... as a double, so it rounds down to 20.0
    assert out[2].gender == "Unknown" and out[3].loyalty_score == 20.0


def test_all_ages_missing_gives_no_rows(spark):
    rows = [(1, "Male", None, "A", 1.0), (2, "Male", None, "A", 1.0)]
    assert cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMER_DDL)).count() == 0


def test_mean_price_includes_rejected_rows(spark):
    ddl = "product_id long, product_name string, category string, price double, stock double"
    rows = [(1, "a", "c", -10.0, 1.0), (2, "b", "c", 20.0, 1.0), (3, "c", "c", 50.0, 1.0),
            (4, None, None, None, -0.5), (5, "e", "c", 5.0, -2.0)]
    kept = {r.product_id: r for r in cleaning.clean_products(spark.createDataFrame(rows, ddl)).collect()}
    # mean of -10, 20, 50 and 5: rejected rows count
    assert sorted(r.price for r in kept.values()) == [16.25, 20.0, 50.0]
    assert kept[4].stock == 0 and kept[4].product_name == "Unknown Product" and kept[4].category == "Uncategorized"
    rejected = {r.product_id: r.reason for r in cleaning.rejected_products(spark.createDataFrame(rows, ddl)).collect()}
    assert rejected == {1: "negative_price", 5: "negative_stock"}


def test_round_then_filter_ratings(spark):
    ddl = "review_id long, customer_id long, product_id long, rating double, review_text string"
    rows = [(1, 1, 1, 0.94, "a"), (2, 1, 1, 0.96, "  "), (3, 1, 1, 5.04, None), (4, 1, 1, 5.06, "\tok　"),
            (5, None, None, float("nan"), "x")]
    kept = {r.review_id: r for r in cleaning.clean_reviews(spark.createDataFrame(rows, ddl)).collect()}
    assert {k: v.rating for k, v in kept.items() if k != 5} == {2: 1.0, 3: 5.0}
    assert kept[2].review_text == "" and kept[3].review_text == "No review text"
    assert kept[5].customer_id == 0 and kept[5].rating == 3.0
    rejected = cleaning.rejected_reviews(spark.createDataFrame(rows, ddl)).collect()
    assert sorted((r.review_id, r.rating_used) for r in rejected) == [(1, 0.9), (4, 5.1)]


def test_orders_dates_values_and_text(spark):
    ddl = ("order_id long, customer_id long, order_date string, product_category string, order_value double, "
           "payment_method string, delivered string")
    rows = [
        (1, 7, "2025-02-03", None, 10.0, " credit card ", "true"),
        (2, 7, "2025-02-30", "A", 20.0, "UPI", "FALSE"),
        (3, None, "junk", "A", None, "upi", " yes "),
        (None, 8, "2025-02-04 10:00:00", "A", None, None, None),
        (5, 8, None, "A", -4.0, "Cash", "y"),
    ]
    kept = {r.order_id: r for r in cleaning.clean_orders(spark.createDataFrame(rows, ddl)).collect()}
    assert set(kept) == {1, 0}
    assert kept[1].order_date == dt.datetime(2025, 2, 3) and kept[1].product_category == "Unknown"
    assert kept[1].payment_method == "Credit Card" and kept[1].delivered == "Yes"
    # mean of 10, 20 and -4 over all deduplicated rows, dropped ones included
    assert kept[0].order_value == 8.67 and kept[0].payment_method == "Unknown" and kept[0].delivered == "No"
    rejected = cleaning.rejected_orders(spark.createDataFrame(rows, ddl)).collect()
    assert sorted(r.order_id or 0 for r in rejected) == [2, 3, 5]


def test_unknown_table_names_are_only_deduplicated(spark):
    ddl = "customer_id long, gender string, age double, city string, loyalty_score double"
    rows = [(None, " male ", 500.0, None, None), (None, " male ", 500.0, None, None)]
    df = spark.createDataFrame(rows, ddl)
    out = cleaning.clean_dataset({"Customers": df, "customers": df})
    assert [tuple(r) for r in out["Customers"].collect()] == [(None, " male ", 500.0, None, None)]
    assert out["customers"].count() == 0
