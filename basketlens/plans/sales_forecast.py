"""Forecast weekly orders per category for the coming quarter.

Orders are counted per category and quarter of 13 weeks, backwards from the day of the
forecast. Several simple ways to tell the next quarter from those before it are tried on the
past year, and the one that came closest over all categories is used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.session import reliable_checkpoint

WEEKS = 13
#: Past quarters that every way of forecasting is tried on.
TRIALS = 4


def _expected(quarters: list[Column]) -> dict[str, Column]:
    """Ways to tell a quarter's orders from the five ``quarters`` before it, the latest first."""
    mean = lambda n: reduce(Column.__add__, quarters[:n]) / n
    return {
        "last quarter": mean(1),
        "last half year": mean(2),
        "last year": mean(4),
        # The step that followed the same quarter a year ago; one order more keeps it finite.
        "season": quarters[0] * (quarters[3] + 1) / (quarters[4] + 1),
    }


def sales_forecast(orders: DataFrame, days_back: int = 7 * WEEKS) -> DataFrame:
    """``(product_category, week, orders)`` for the 13 weeks that start ``days_back`` days before the latest order.

    Only orders up to that day have a say, and only categories with one are forecast. With
    ``days_back`` 0 the forecast is for the weeks to come.
    """
    orders = reliable_checkpoint(orders.select("product_category", "order_date"))
    latest = orders.agg(F.max("order_date")).first()[0]
    day = F.lit(latest).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days_back))
    known = orders.where(F.col("order_date") <= day)
    # Quarter 0 ends with the day itself and begins just after the same time 91 days earlier.
    back = F.floor((F.unix_timestamp(day) - F.unix_timestamp("order_date")) / (86400 * 7 * WEEKS))
    counts = known.groupBy("product_category").agg(
        *(F.count(F.when(back == i, 1)).cast("double").alias(f"q{i}") for i in range(TRIALS + 5))
    )
    counts = reliable_checkpoint(counts)
    quarters = [F.col(f"q{i}") for i in range(TRIALS + 5)]
    misses = {
        name: reduce(Column.__add__, (F.abs(_expected(quarters[i + 1 :])[name] - quarters[i]) for i in range(TRIALS)))
        for name in _expected(quarters)
    }
    missed = counts.agg(*(F.sum(miss).alias(name) for name, miss in misses.items())).first().asDict()
    best = min(missed, key=lambda name: missed[name] or 0.0)
    weeks = F.explode(F.sequence(F.lit(1), F.lit(WEEKS))).alias("week")
    return counts.select("product_category", weeks, (_expected(quarters)[best] / WEEKS).alias("orders"))
