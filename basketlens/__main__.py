"""Command line: run the preparation, reporting or workbook jobs.

    python -m basketlens prepare RAW_FOLDER PREPARED_FOLDER
    python -m basketlens report PREPARED_FOLDER REPORTS_FOLDER [--resume]
    python -m basketlens workbooks FILES_FOLDER OUTPUT_FOLDER

RAW_FOLDER holds shoppers.parquet, products.parquet, purchases.parquet and
reviews.parquet; FILES_FOLDER holds exported workbook files.
"""

from __future__ import annotations

import argparse

from basketlens.schemas import TABLES
from basketlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    prepare = sub.add_parser("prepare", help="deduplicate, clean and save the four raw tables")
    prepare.add_argument("raw")
    prepare.add_argument("prepared")
    report = sub.add_parser("report", help="write the eight CSV reports from prepared tables")
    report.add_argument("prepared")
    report.add_argument("reports")
    report.add_argument("--resume", action="store_true", help="rewrite only reports that are not current")
    books = sub.add_parser("workbooks", help="load exported workbooks, clean them and write the reports")
    books.add_argument("files")
    books.add_argument("output")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "prepare":
        from basketlens.plans.jobs import clean_and_save
        from basketlens.sources.tables import read_raw_tables

        clean_and_save(spark, read_raw_tables(spark, args.raw), args.prepared).show()
    elif args.command == "report":
        from basketlens.plans import jobs

        paths = {t: f"{args.prepared.rstrip('/')}/{t}" for t in TABLES}
        tables = {t: spark.read.parquet(path) for t, path in paths.items()}
        if args.resume:
            fingerprint = jobs.files_fingerprint(spark, list(paths.values()))
            jobs.resume_reports(spark, tables, args.reports, fingerprint).show()
        else:
            jobs.run_all_reports(spark, tables, args.reports).show()
    else:
        from basketlens.plans.ingest import workbooks_to_reports
        from basketlens.sources.workbooks import read_workbook_files

        workbooks_to_reports(spark, read_workbook_files(spark, args.files), args.output).show()


if __name__ == "__main__":
    main()
