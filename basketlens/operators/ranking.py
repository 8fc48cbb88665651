"""Exact global ranks, quantiles and tiers that scale past one task.

A window over the whole table (``Window.orderBy`` with no partition) sends every row
to a single task, and exact ``percentile`` keeps every distinct value in one buffer.
``ValuePositions`` instead works on the distinct values:

1. Count the rows per distinct value (``ties``), combining map-side.
2. Range-partition the distinct values into ordered slices and checkpoint them, so
   the slice boundaries stay fixed if anything is recomputed.
3. Inside each slice, a running sum gives the rows below each value in that slice;
   the totals of the earlier slices (one small row per slice) are broadcast and
   added, giving ``below``: the number of rows with a smaller value.

From ``below``, ``ties`` and the row count ``n`` follow the average rank
(``below + (ties + 1) / 2``), the value at any position, linear-interpolated
quantiles, and thirds. Slices are balanced by Spark's range partitioner and only
affect speed, never the result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import reliable_checkpoint

TIER_LABELS = ("Low", "Medium", "High")


class ValuePositions:
    """Positions of the distinct non-null values of one column.

    ``table`` has one row per distinct value with columns ``value``, ``ties`` and
    ``below``; ``n`` is the number of non-null rows.
    """

    def __init__(self, df: DataFrame, column: str, slices: int | None = None):
        spark = df.sparkSession
        if slices is None:
            slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
        counts = (
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("ties"))
        )
        sliced = reliable_checkpoint(
            counts.repartitionByRange(max(1, slices), "value").withColumn("slice", F.spark_partition_id())
        )
        # One row per slice: how many rows lie in all earlier slices.
        earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
        offsets = (
            sliced.groupBy("slice")
            .agg(F.sum("ties").alias("slice_rows"))
            .select("slice", F.coalesce(F.sum("slice_rows").over(earlier), F.lit(0)).alias("offset"))
        )
        before_in_slice = Window.partitionBy("slice").orderBy("value").rowsBetween(
            Window.unboundedPreceding, -1
        )
        self.table = sliced.join(F.broadcast(offsets), "slice").select(
            "value",
            "ties",
            (F.col("offset") + F.coalesce(F.sum("ties").over(before_in_slice), F.lit(0))).alias("below"),
        )
        total = sliced.agg(F.sum("ties")).first()[0]
        self.n = int(total or 0)
        self.column = column

    # -- per-value columns (use on ``table`` or after ``attach``) --

    def average_rank(self, ascending: bool = True) -> Column:
        """Position from 1, ties sharing the mean of their positions."""
        asc = F.col("below") + (F.col("ties") + F.lit(1)) / F.lit(2.0)
        return asc if ascending else F.lit(float(self.n + 1)) - asc

    def tier(self, labels: tuple[str, str, str] = TIER_LABELS) -> Column:
        """Thirds split at the exact 1/3 and 2/3 quantiles, closed on the right.

        A value is in the first third when it is <= the 1/3 quantile, which for a value
        with ``below`` smaller rows holds exactly when 3 * below <= n - 1; likewise for
        the second third. Equal values share a tier and a tier may be empty.
        """
        n1 = F.lit(self.n - 1)
        below3 = F.col("below") * F.lit(3)
        return (
            F.when(below3 <= n1, F.lit(labels[0]))
            .when(below3 <= n1 * F.lit(2), F.lit(labels[1]))
            .otherwise(F.lit(labels[2]))
        )

    def attach(self, df: DataFrame, column: str | None = None, **outputs: Column) -> DataFrame:
        """Join per-value outputs back onto ``df`` by the ranked column.

        ``outputs`` maps new column names to expressions over ``value``, ``ties`` and
        ``below``. The join is an equi-join on the value; adaptive execution
        broadcasts the value table when it is small and splits a hot value otherwise.
        """
        column = column or self.column
        per_value = self.table.select(F.col("value").alias(column), *[e.alias(k) for k, e in outputs.items()])
        return df.join(per_value, column, "left").select(*df.columns, *outputs)

    # -- quantiles --

    def quantile(self, p: float) -> DataFrame:
        """One row, column ``quantile``: linear interpolation at position (n - 1) * p.

        Null when there are no values. For 1, 2, 3, 4 and p = 0.75 it is 3.25.
        """
        spark = self.table.sparkSession
        if self.n == 0:
            return spark.range(1).select(F.lit(None).cast("double").alias("quantile"))
        pos = (self.n - 1) * p
        lo, hi = math.floor(pos), math.ceil(pos)
        frac = pos - lo

        def at(k: int) -> Column:
            holds = (F.col("below") <= F.lit(k)) & (F.lit(k) < F.col("below") + F.col("ties"))
            return F.max(F.when(holds, F.col("value").cast("double")))

        bounds = self.table.agg(at(lo).alias("lo"), at(hi).alias("hi"))
        return bounds.select(
            (F.col("lo") + (F.col("hi") - F.col("lo")) * F.lit(frac)).alias("quantile")
        )


# -- approximate variants: one pass with Spark's quantile sketch, no checkpoint --


def approx_quantile(df: DataFrame, column: str, p: float, relative_error: float = 0.001) -> Column:
    """Scalar column: an approximate p-quantile whose rank error is about relative_error * n.

    ``percentile_approx`` returns an actual value of the column; its accuracy argument
    is 1 / relative_error.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    return df.agg(F.percentile_approx(column, F.lit(p), accuracy)).scalar()


def approx_tiers(
    df: DataFrame, column: str, labels: tuple[str, str, str] = TIER_LABELS, relative_error: float = 0.001
) -> DataFrame:
    """Thirds of ``column`` split at approximate 1/3 and 2/3 quantiles.

    The edges are actual values found by the sketch; a value is in the lower tier when
    it is <= the edge, so order holds and equal values share a tier.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    edges = df.agg(F.percentile_approx(column, F.array(F.lit(1 / 3), F.lit(2 / 3)), accuracy).alias("e"))
    e = edges.scalar()
    c = F.col(column)
    return df.withColumn(
        "tier",
        F.when(c <= e[0], F.lit(labels[0])).when(c <= e[1], F.lit(labels[1])).otherwise(F.lit(labels[2])),
    )


def approx_average_rank(
    df: DataFrame, column: str, ascending: bool = True, splits: int = 400, relative_error: float = 0.0005
) -> Column:
    """Approximate tie-averaged rank of ``column`` from ``splits`` sketch quantiles.

    One aggregate pass finds the values at ranks n/splits, 2n/splits, ...; a value's
    rank is read off from how many of them lie below it and how many at or below it.
    The error is at most about n / splits + relative_error * n positions (0.3% of n
    with the defaults); equal values get equal ranks and the rank never decreases as
    the value grows. Costs one pass and no shuffle of the rows.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    probs = F.array(*[F.lit(i / splits) for i in range(1, splits)])
    # The sketch result is splits - 1 numbers whatever the data size; it becomes a literal.
    summary = df.agg(F.percentile_approx(column, probs, accuracy).alias("edges"), F.count(column).alias("n")).first()
    n = int(summary["n"] or 0)
    edges = F.array(*[F.lit(float(e)) for e in (summary["edges"] or [])])
    v = F.col(column).cast("double")
    below = F.size(F.filter(edges, lambda e: e < v))
    at_or_below = F.size(F.filter(edges, lambda e: e <= v))
    step = F.lit(n / float(splits))
    asc = (below + at_or_below) / F.lit(2.0) * step + F.lit(0.5)
    asc = F.least(F.greatest(asc, F.lit(1.0)), F.lit(float(max(n, 1))))
    return asc if ascending else F.lit(float(n + 1)) - asc
