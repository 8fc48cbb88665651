"""Whole-row deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column; nulls compare equal.

    Spark hashes all columns, combines copies map-side and shuffles once, so the
    cost is one exchange of the table; copies of the same row are few, so no key
    is hot.
    """
    return df.dropDuplicates()


def after_dedup(condition: Column) -> Column:
    """``condition`` as a filter that Spark applies after the deduplication, not before.

    Moved below it, the filter would make the shuffle of the kept rows differ from that of
    the rows behind the column means, and the table would be read and shuffled twice. Spark
    never moves a condition that asks for the partition, here one that always holds.
    """
    return F.when(F.spark_partition_id() >= 0, condition)
