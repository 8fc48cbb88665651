"""Reports on how customers behave over time: order intervals, segment changes and retention.

Every report first reduces the orders to one row per customer and moment, or per customer
and month. Windows only run over those, so the number of rows behind one customer is bounded
by the calendar, however large a share of the orders the customer places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import elapsed_days
from basketlens.functions.numbers import cents_to_amount, to_cents
from basketlens.plans.reports import segment


def repeat_purchase_interval(orders: DataFrame) -> DataFrame:
    """Per customer of cleaned orders: the number of orders and the median days between them.

    Rows that agree in customer, time and order id are one order sent again, except that every
    row with id 0 is an order of its own. Days are complete 24-hour periods; the median is exact
    and null for a customer with one order.
    """
    month = F.trunc("order_date", "month")
    sent = orders.groupBy("customer_id", "order_date", "order_id").agg(F.count("*").alias("rows"))
    each = F.when(F.col("order_id") == 0, F.col("rows")).otherwise(1)
    moments = sent.groupBy("customer_id", "order_date").agg(F.sum(each).alias("orders"))

    # Order times have whole seconds, which bounds the moments of a customer's month.
    in_month = Window.partitionBy("customer_id", "month").orderBy("order_date")
    before = F.lag("order_date").over(in_month)
    within = moments.withColumn("month", month).select("customer_id", "order_date", before.alias("before"))
    edges = moments.groupBy("customer_id", month.alias("month")).agg(F.min("order_date").alias("order_date"), F.max("order_date").alias("last"))
    last = F.lag("last").over(Window.partitionBy("customer_id").orderBy("month"))
    across = edges.select("customer_id", "order_date", last.alias("before"))

    gaps = within.unionByName(across).where("before IS NOT NULL")
    days = gaps.select("customer_id", elapsed_days("before", "order_date").alias("days"), F.lit(1).cast("long").alias("times"))
    # Orders at one moment have no time between them; the row is there for every customer.
    at_once = moments.select("customer_id", F.lit(0).cast("long").alias("days"), (F.col("orders") - 1).alias("times"))
    lengths = days.unionByName(at_once).groupBy("customer_id", "days").agg(F.sum("times").alias("times"))

    by_length = Window.partitionBy("customer_id").orderBy("days")
    everything = Window.partitionBy("customer_id")
    placed = lengths.select(
        "customer_id",
        "days",
        F.sum("times").over(by_length).alias("up_to"),
        F.sum("times").over(everything).alias("intervals"),
    )
    lower, upper = (F.floor((F.col("intervals") + i) / 2) for i in (1, 2))
    middle = [F.min(F.when(F.col("up_to") >= place, F.col("days"))) for place in (lower, upper)]
    median = F.when(F.max("intervals") > 0, (middle[0] + middle[1]) / 2)
    return placed.groupBy("customer_id").agg((F.max("intervals") + 1).alias("orders"), median.alias("median_days"))


def _customer_months(orders: DataFrame) -> DataFrame:
    """One row per customer and calendar month with an order: orders, spend and the last order time."""
    return orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count("*").alias("orders"), F.sum(to_cents("order_value")).alias("cents"), F.max("order_date").alias("last_order")
    )


def segment_migration(orders: DataFrame) -> DataFrame:
    """Per month with orders: how many customers went from one segment to another, or stayed.

    A customer's segment in a month follows from all orders up to its end, measured from
    the latest of them. Before their first order customers are ``New``.
    """
    active = _customer_months(orders)
    # A handful of rows: the months in order, each with its latest order time.
    latest = active.groupBy("month").agg(F.max("last_order").alias("now"))
    calendar = latest.agg(F.array_sort(F.collect_list(F.struct("month", "now")))).scalar()
    in_order = Window.partitionBy("customer_id").orderBy("month")
    states = active.select(
        "customer_id",
        "last_order",
        F.col("month").alias("since"),
        F.lead("month").over(in_order).alias("until"),
        F.sum("orders").over(in_order).alias("orders"),
    )
    # A customer's order count stands until their next month with orders; recency goes on.
    lasts = states.withColumn("calendar", calendar).select(
        "customer_id",
        "last_order",
        "orders",
        F.inline(F.expr("filter(calendar, m -> m.month >= since AND (until IS NULL OR m.month < until))")),
    )
    placed = lasts.select("customer_id", "month", segment(elapsed_days("last_order", "now"), F.col("orders")).alias("to_segment"))
    moved = placed.withColumn("from_segment", F.coalesce(F.lag("to_segment").over(in_order), F.lit("New")))
    return moved.groupBy("month", "from_segment", "to_segment").agg(F.count("*").alias("customers")).orderBy("month", "from_segment", "to_segment")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers who order, their share and spend."""
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort")
    active = _customer_months(orders).select("month", "cents", first)
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    grouped = active.groupBy("cohort", since.alias("months_since")).agg(F.count("*").alias("customers"), F.sum("cents").alias("cents"))
    # Everyone of a cohort orders in its first month.
    size = F.first("customers").over(Window.partitionBy("cohort").orderBy("months_since"))
    return grouped.select(
        "cohort", "months_since", "customers", (F.col("customers") / size).alias("retention"), cents_to_amount("cents").alias("order_value")
    ).orderBy("cohort", "months_since")
