"""Sinks: saved Parquet tables and CSV report exports."""

from basketlens.sinks.csv import csv_text_columns, export_csv, read_csv_text
from basketlens.sinks.tables import multiset_fingerprint, save_table

__all__ = ["csv_text_columns", "export_csv", "multiset_fingerprint", "read_csv_text", "save_table"]
