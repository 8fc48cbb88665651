"""Read raw sheet tables and saved cleaned tables from Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.schemas import REQUIRED_COLUMNS, TABLES

# File stems under which the back office exports each logical table.
RAW_TABLE_FILES = {
    "customers": "shoppers",
    "products": "products",
    "orders": "purchases",
    "reviews": "reviews",
}


def raw_table_path(folder: str, table: str) -> str:
    """Where ``folder`` holds a raw table."""
    return f"{folder.rstrip('/')}/{RAW_TABLE_FILES.get(table, table)}.parquet"


def read_raw_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table (``customers``, ``products``, ``orders`` or ``reviews``) from ``folder``."""
    return spark.read.parquet(raw_table_path(folder, table))


def read_raw_tables(spark: SparkSession, folder: str, tables: list[str] | None = None) -> dict[str, DataFrame]:
    """The raw dataset as a name to DataFrame mapping; scans are lazy."""
    return {name: read_raw_table(spark, folder, name) for name in (tables or TABLES)}


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A saved cleaned table, read back by its name from the dataset folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def check_required_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row (table, column) per column a table's rule set needs but the table lacks.

    Only the schemas are inspected, so this costs no job. Tables without a rule set
    need nothing.
    """
    missing = [
        (name, column)
        for name, df in tables.items()
        for column in REQUIRED_COLUMNS.get(name, [])
        if column not in df.columns
    ]
    schema = T.StructType(
        [T.StructField("table", T.StringType(), False), T.StructField("column", T.StringType(), False)]
    )
    return spark.createDataFrame(missing, schema)


def require_columns(tables: dict[str, DataFrame]) -> None:
    """Raise before any work starts if a table lacks a column its rule set needs."""
    gaps = [
        f"{name}.{column}"
        for name, df in tables.items()
        for column in REQUIRED_COLUMNS.get(name, [])
        if column not in df.columns
    ]
    if gaps:
        raise ValueError("missing required columns: " + ", ".join(gaps))


def dataset_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name, row count (copies included) and column count.

    The counts of all tables are computed by one union of partial aggregates, so the
    row data never leaves the executors.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
