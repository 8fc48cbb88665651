"""How late and corrected orders change the revenue of months that were already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numbers import cents_to_amount, to_cents


def revenue_restatements(orders: DataFrame) -> DataFrame:
    """Per month of order and month of report: the orders and revenue known at the end of the latter.

    A row of the cleaned ``orders`` counts from its ``loaded_at`` until a later row with its
    ``order_id`` arrives; rows with id 0 are never replaced, and rows that arrive together
    count together. A month has a row for each month in which one of its orders came or was
    replaced. Rows with id 0, which may be many, take no part in the search for later versions.
    """
    month = F.trunc("order_date", "month").alias("month")
    sent = orders.groupBy("order_id", "loaded_at", month).agg(F.count("*").alias("orders"), F.sum(to_cents("order_value")).alias("cents"))
    versions = sent.where("order_id != 0").groupBy("order_id", "loaded_at").agg(F.collect_list(F.struct("month", "orders", "cents")).alias("rows"))
    until = F.lead("loaded_at").over(Window.partitionBy("order_id").orderBy("loaded_at"))
    replaced = versions.withColumn("until", until).where("until IS NOT NULL").select("until", F.inline("rows"))

    change = lambda rows, at, sign: rows.select(
        "month", F.trunc(at, "month").alias("reported"), (sign * F.col("orders")).alias("orders"), (sign * F.col("cents")).alias("cents")
    )
    changes = change(sent, "loaded_at", 1).unionByName(change(replaced, "until", -1))
    changes = changes.groupBy("month", "reported").agg(F.sum("orders").alias("orders"), F.sum("cents").alias("cents"))
    so_far = Window.partitionBy("month").orderBy("reported")
    return changes.select(
        "month", "reported", F.sum("orders").over(so_far).alias("orders"), cents_to_amount(F.sum("cents").over(so_far)).alias("order_value")
    ).orderBy("month", "reported")
