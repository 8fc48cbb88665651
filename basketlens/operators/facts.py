"""Per-customer order facts and spend, the shared inputs of most reports.

Orders are aggregated to one row per customer *before* any join: the wholesale
account and id 0 are hot keys in the order table, and Spark's map-side partial
aggregation collapses each of them to one row per task before the shuffle.
Money is summed as whole cents (long), so totals are exact and independent of
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import elapsed_days
from basketlens.functions.numbers import to_cents


def customer_cents(orders: DataFrame) -> DataFrame:
    """``customer_id``, ``cents``: exact total spend per customer id of cleaned orders."""
    return orders.groupBy("customer_id").agg(F.sum(to_cents("order_value")).alias("cents"))


def customer_facts(orders: DataFrame) -> DataFrame:
    """One row per customer id: first and last order time, order count, spend in cents."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(to_cents("order_value")).alias("cents"),
    )


def latest_order_time(facts: DataFrame) -> Column:
    """Scalar column: the latest order time of the whole table, the reports' "now"."""
    return facts.agg(F.max("last_order")).scalar()


def with_recency(facts: DataFrame) -> DataFrame:
    """Add ``recency_days``: complete days from the customer's last order to the latest order."""
    return facts.withColumn("recency_days", elapsed_days("last_order", latest_order_time(facts)))


def shopper_cents(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every cleaned customer row with its id's total spend in cents (0 without orders).

    A customer id on several rows gives each row the full spend; orders of ids that
    have no customer row are left out. The order side is one row per id, so the join
    never multiplies order rows.
    """
    spend = customer_cents(orders)
    return customers.join(spend, "customer_id", "left").withColumn(
        "cents", F.coalesce(F.col("cents"), F.lit(0).cast("long"))
    )
