"""Jobs over folders of exported workbooks.

The decode runs once per job: its records are persisted and every table, size
report and error list is read from that one pass.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from basketlens.plans import cleaning, jobs
from basketlens.schemas import RAW_TYPES, REQUIRED_COLUMNS
from basketlens.sinks.tables import save_table
from basketlens.sources import workbooks as wb
from basketlens.sources.tables import dataset_profile, require_columns

# Sheets the reports read; products is loaded by the reporting job but unused.
REPORT_SHEETS = ["customers", "orders", "reviews"]


def sheet_tables(decoded: DataFrame) -> dict[str, DataFrame]:
    """Every sheet name as one typed table (same-named sheets across files form one table).

    Columns that a table's cleaning rules need are there even if no sheet has them.
    """
    tables = {}
    for name, found in wb.sheet_columns(decoded).items():
        needed = {c: RAW_TYPES[name][c] for c in REQUIRED_COLUMNS.get(name, [])}
        tables[name] = wb.sheet_table(decoded, name, needed | found)
    return tables


def ingest_workbooks(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Decode the files, write one table per sheet name under ``root``, and list sheet sizes.

    Unreadable files are written to ``root/_errors`` and do not stop the load. A sheet with
    a header only gives an empty table; one without any cell has no columns to write.
    Returns (file_name, sheet, rows, columns) for every sheet of every readable file.
    """
    decoded = wb.decode_workbooks(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        save_table(wb.workbook_errors(decoded), root, "_errors")
        for name, table in sheet_tables(decoded).items():
            if table.columns:
                save_table(table, root, name)
        sizes = save_table(wb.sheet_sizes(decoded), root, "_sheets")
    finally:
        decoded.unpersist()
    return spark.read.parquet(sizes)


def clean_and_inspect(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Decode, clean every table by its exact name, and report cleaned sizes; saves nothing."""
    decoded = wb.decode_workbooks(files).persist(StorageLevel.MEMORY_AND_DISK)
    cleaned = cleaning.clean_dataset(sheet_tables(decoded))
    profile = dataset_profile(cleaned)
    rows = profile.collect()
    decoded.unpersist()
    return spark.createDataFrame(rows, profile.schema)


def workbooks_to_reports(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """End to end: decode, clean and save the four tables, then write the eight reports.

    Fails before writing any report when no readable file has a sheet a report
    needs. Unreadable files are listed in ``root/ingest_errors``; cleaned tables go
    to ``root/prepared`` and reports to ``root/reports``.
    """
    decoded = wb.decode_workbooks(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = sheet_tables(decoded)
        missing = [s for s in REPORT_SHEETS if s not in tables]
        if missing:
            raise ValueError("no readable workbook has the sheets " + ", ".join(missing))
        save_table(wb.workbook_errors(decoded), root, "ingest_errors")
        raw = {name: tables[name] for name in ["customers", "products", "orders", "reviews"] if name in tables}
        require_columns(raw)
        jobs.clean_and_save(spark, raw, f"{root.rstrip('/')}/prepared")
        prepared = {name: spark.read.parquet(f"{root.rstrip('/')}/prepared/{name}") for name in raw}
        return jobs.run_all_reports(spark, prepared, f"{root.rstrip('/')}/reports")
    finally:
        decoded.unpersist()
