"""Saving tables as Parquet folders and checking round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def save_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` to ``root/name`` as Parquet, replacing any earlier table of that name.

    Spark's commit protocol makes the files visible only when every task has
    finished, so a failed write is redone by running the job again.
    """
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def multiset_fingerprint(df: DataFrame) -> DataFrame:
    """One row (rows, checksum): the row count and the sum of whole-row hashes.

    Equal multisets of rows give equal fingerprints whatever the row order or
    partitioning, so two tables can be compared with two scans and no shuffle.
    """
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0)).alias("checksum"))
