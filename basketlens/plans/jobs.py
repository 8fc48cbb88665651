"""End-to-end jobs: prepare (clean and save) and report (eight CSV reports).

The preparation job deduplicates each raw table once and keeps the result in
memory and on disk while its statistics and both outputs (cleaned rows and the
quarantine of dropped rows) are written. The reporting job loads the cleaned
tables once, keeps them cached, and writes every report from that one load.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators.dedup import distinct_rows
from basketlens.operators.facts import customer_facts, shopper_cents
from basketlens.plans import cleaning, reports
from basketlens.session import path_exists
from basketlens.sinks.csv import export_csv
from basketlens.sinks.tables import multiset_fingerprint, save_table
from basketlens.sources.tables import require_columns

# The eight reports in the order the reporting job writes them. Each builder reads the
# cached cleaned tables, in which each customer row has its spend in cents, and the shared
# per-customer facts ("facts").
REPORTS: list[tuple[str, Callable[[dict[str, DataFrame]], DataFrame]]] = [
    ("01_customer_segmentation", lambda t: reports.rfm_from_facts(t["facts"])),
    ("02_top_categories", lambda t: reports.top_categories(t["orders"])),
    ("03_customer_demographics_detailed", lambda t: reports.demographics_detailed_from_spend(t["customers"], t["customers"])),
    ("03_customer_demographics_summary", lambda t: reports.demographics_summary_from_spend(t["customers"])),
    ("04_customer_loyalty", lambda t: reports.loyalty_levels_from_spend(t["customers"])),
    ("05_review_rating_insights", lambda t: reports.rating_insights_from_facts(t["reviews"], t["facts"], t["customers"])),
    ("06_customer_ltv", lambda t: reports.ltv_from_facts(t["facts"])),
    ("07_churn_analysis", lambda t: reports.churn_from_facts(t["facts"])),
]

_SIZE_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("columns", T.IntegerType(), False),
    ]
)
_REPORT_SCHEMA = T.StructType(
    [T.StructField("report", T.StringType(), False), T.StructField("rows", T.LongType(), False)]
)


def clean_and_save(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Check, deduplicate, clean and save each table; quarantine dropped rows beside it.

    Writes ``root/<table>`` and ``root/rejected_<table>`` for customers, products,
    orders and reviews (other tables are deduplicated and saved as they are), each
    replacing earlier output. A rerun after a stop rewrites every table, so the
    result is the same as one clean run. Returns (table, rows, columns) as written.
    """
    require_columns(raw)
    sizes = []
    for name, df in raw.items():
        rows = distinct_rows(df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rule = cleaning.RULES.get(name)
            if rule is None:
                save_table(rows, root, name)
            else:
                rules = rule(rows)
                save_table(rules.kept(), root, name)
                save_table(rules.rejected(), root, f"rejected_{name}")
        finally:
            rows.unpersist()
        saved = spark.read.parquet(f"{root.rstrip('/')}/{name}")
        sizes.append((name, saved.count(), len(saved.columns)))
    return spark.createDataFrame(sizes, _SIZE_SCHEMA)


def reprocess_rejected_orders(spark: SparkSession, raw_orders: DataFrame, root: str, formats: list[str]) -> DataFrame:
    """Read the rejected orders under ``root`` again with further date formats, and return those recovered.

    Works on the output of ``clean_and_save``. Recovered orders go to ``root/recovered_orders``,
    which ``complete_orders`` reads together with ``root/orders``; the others stay in
    ``root/rejected_orders_left``. Both are written anew from all rejected orders each time, so
    another run adds nothing twice and the large table is never rewritten.
    """
    recovered, left = cleaning.recover_orders(raw_orders, formats)
    save_table(left, root, "rejected_orders_left")
    return spark.read.parquet(save_table(recovered, root, "recovered_orders"))


def complete_orders(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned orders under ``root``, with those recovered from the rejected ones."""
    root = root.rstrip("/")
    recovered = [f"{root}/recovered_orders"] if path_exists(spark, f"{root}/recovered_orders/_SUCCESS") else []
    return spark.read.parquet(f"{root}/orders", *recovered)


def publish_dashboard_orders(spark: SparkSession, orders: DataFrame, customers: DataFrame, root: str) -> DataFrame:
    """Write the dashboard table to ``root/dashboard_orders``, replacing earlier output, and return it."""
    return spark.read.parquet(save_table(reports.dashboard_orders(orders, customers), root, "dashboard_orders"))


def save_dataset(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Save each table under its name, read it back, and confirm the round trip.

    Returns (table, rows, same): ``same`` is true when the read-back rows equal the
    saved rows as a multiset (count and whole-row hash sum) with the same columns
    and types.
    """
    out = []
    for name, df in tables.items():
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            save_table(cached, root, name)
            back = spark.read.parquet(f"{root.rstrip('/')}/{name}")
            same_schema = [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in cached.schema]
            a = multiset_fingerprint(cached).first()
            b = multiset_fingerprint(back).first()
            out.append((name, int(b["rows"]), bool(same_schema and a == b)))
        finally:
            cached.unpersist()
    schema = T.StructType(
        [
            T.StructField("table", T.StringType(), False),
            T.StructField("rows", T.LongType(), False),
            T.StructField("same", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(out, schema)


#: The columns that the reports read.
_REPORT_COLUMNS = {
    "customers": ["customer_id", "gender", "age", "city", "loyalty_score"],
    "orders": ["customer_id", "order_date", "product_category", "order_value"],
    "reviews": ["customer_id", "rating"],
}


def _cache_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Cache what the reports read of the cleaned tables, and the per-customer order facts.

    Several reports need the spend of each customer row, so it is joined to the customers here, once.
    The caches are filled here, one table at a time, so reports written in parallel
    afterwards all read them instead of each cleaning the same input.
    """
    read = {k: tables[k].select(*c) for k, c in _REPORT_COLUMNS.items()}
    cached = {k: read[k].persist(StorageLevel.MEMORY_AND_DISK) for k in ("orders", "reviews")}
    cached["facts"] = customer_facts(cached["orders"]).persist(StorageLevel.MEMORY_AND_DISK)
    cached["customers"] = shopper_cents(read["customers"], cached["orders"]).persist(StorageLevel.MEMORY_AND_DISK)
    for df in cached.values():
        df.count()
    return cached


def _write_report(df: DataFrame, path: str) -> int:
    """Write one report and return its row count, counted while writing."""
    seen = Observation()
    export_csv(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return int(seen.get.get("rows") or 0)


def _write_reports(
    spark: SparkSession,
    todo: list[tuple[str, Callable]],
    tables: dict[str, DataFrame],
    out_dir: str,
    parallel: int,
    fingerprint: str | None = None,
) -> dict[str, int]:
    """Write reports from ``parallel`` threads; Spark runs their jobs side by side.

    With a ``fingerprint`` of the inputs, each report gets a manifest as soon as it is written.
    """

    def one(item):
        name, build = item
        path = f"{out_dir.rstrip('/')}/{name}"
        rows = _write_report(build(tables), path)
        if fingerprint is not None:
            manifest = spark.createDataFrame([(fingerprint, _files_of(spark, path), rows)], _MANIFEST).coalesce(1)
            manifest.write.mode("overwrite").json(f"{out_dir.rstrip('/')}/_manifests/{name}")
        return name, rows

    if parallel <= 1 or len(todo) <= 1:
        return dict(one(item) for item in todo)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return dict(pool.map(one, todo))


def run_all_reports(
    spark: SparkSession, cleaned: dict[str, DataFrame], out_dir: str, parallel: int = 4
) -> DataFrame:
    """Write the eight reports as CSV folders under ``out_dir`` from one load of the tables.

    The cleaned tables and per-customer facts are cached for the run, so every report
    reads the same snapshot; the cache is filled before the reports start. Reports are
    independent, so up to ``parallel`` of them are written at once. Returns (report,
    rows) with each report's data row count as written, in report order.
    """
    tables = _cache_tables(cleaned)
    try:
        counts = _write_reports(spark, REPORTS, tables, out_dir, parallel)
    finally:
        for df in tables.values():
            df.unpersist()
    return spark.createDataFrame([(name, counts[name]) for name, _ in REPORTS], _REPORT_SCHEMA)


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files at ``paths`` (files or folders): their names, sizes and times.

    Spark lists them as a table with one row per file and adds up a hash of each; their
    contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    marks = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return hashlib.sha256(str(tuple(files.agg(F.count(F.lit(1)), marks).first())).encode()).hexdigest()


_MANIFEST = "fingerprint string, files string, rows long"


def _files_of(spark: SparkSession, path: str) -> str:
    """The names of a report's part files; every write gives them new ones."""
    return ",".join(sorted(f.rpartition("/")[2] for f in spark.read.text(path).inputFiles()))


def _current_rows(spark: SparkSession, out_dir: str, name: str, fingerprint: str) -> int | None:
    """The row count of a report that is complete and from these inputs, else None.

    The manifest must name the files that are there now, so a report that something else
    has written since does not pass.
    """
    root = out_dir.rstrip("/")
    if not all(path_exists(spark, f"{root}/{p}/_SUCCESS") for p in (name, f"_manifests/{name}")):
        return None
    row = spark.read.schema(_MANIFEST).json(f"{root}/_manifests/{name}").first()
    same = row and row["fingerprint"] == fingerprint and row["files"] == _files_of(spark, f"{root}/{name}")
    return int(row["rows"]) if same else None


def resume_reports(
    spark: SparkSession, cleaned: dict[str, DataFrame], out_dir: str, fingerprint: str, parallel: int = 4
) -> DataFrame:
    """Finish a reporting run that stopped part way, so all eight reports are current.

    A report counts as current when its folder was completely written (Spark's
    ``_SUCCESS`` marker) and its manifest names the same input ``fingerprint`` and the
    files that are there. Every other report (missing, partly written, from other inputs
    or written by another job since) is rewritten, then its manifest. Spark's output
    commit makes a report's files visible only once the write has finished.
    """
    current = {name: _current_rows(spark, out_dir, name, fingerprint) for name, _ in REPORTS}
    done = {name: rows for name, rows in current.items() if rows is not None}
    todo = [(name, build) for name, build in REPORTS if name not in done]
    if todo:
        tables = _cache_tables(cleaned)
        try:
            done.update(_write_reports(spark, todo, tables, out_dir, parallel, fingerprint))
        finally:
            for df in tables.values():
                df.unpersist()
    return spark.createDataFrame([(name, done[name]) for name, _ in REPORTS], _REPORT_SCHEMA)
