"""Imputation statistics and constant fills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numbers import nan_to_null
from basketlens.operators.ranking import ValuePositions


def column_mean(df: DataFrame, column: str) -> Column:
    """Scalar column: the mean of the non-null, non-NaN values of ``column``.

    Values are summed as decimals with 15 places, so the mean does not depend on
    partitioning or summation order. Evaluated as an uncorrelated scalar subquery: Spark
    computes it once and reuses the deduplication shuffle it shares with the main query.
    """
    value = nan_to_null(F.col(column)).try_cast("decimal(38,15)")
    return df.agg(F.avg(value).cast("double").alias("mean")).scalar()


def column_median(df: DataFrame, column: str) -> Column:
    """The exact median (mean of the two middle values for even counts) as a literal.

    Computed from distinct values and their counts (``ValuePositions``), so neither
    rows nor distinct values are gathered in one task. Only the one resulting number
    comes back to the Spark driver; using it as a literal keeps later plans free of a
    subquery that several expressions would otherwise repeat.
    """
    values = df.select(nan_to_null(F.col(column)).alias(column))
    median = ValuePositions(values, column).quantile(0.5).first()[0]
    return F.lit(median).cast("double")


def fill_with(column: str | Column, value: Column | object) -> Column:
    """``column`` with nulls (and NaN for floating columns) replaced by ``value``."""
    c = F.col(column) if isinstance(column, str) else column
    v = value if isinstance(value, Column) else F.lit(value)
    return F.coalesce(c, v)
