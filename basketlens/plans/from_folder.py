"""Queries over a folder of raw sheet tables, one function per query.

Each function takes a SparkSession and the folder holding the raw Parquet tables
(``shoppers``, ``products``, ``purchases``, ``reviews`` and ``workbooks``) and
returns a DataFrame. Jobs that write output put it under ``output_root(spark)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import functions as fx
from basketlens.operators import dedup, impute
from basketlens.plans import cleaning, customer_history, reports
from basketlens.sources import tables as src

# Names under which the raw tables are reported: the export's own file names.
EXPORT_NAMES = {"customers": "shoppers", "products": "products", "orders": "purchases", "reviews": "reviews"}


def output_root(spark: SparkSession) -> str:
    """Where folder-level jobs write: ``spark.basketlens.output.dir``, else under the warehouse."""
    configured = spark.conf.get("spark.basketlens.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/basketlens"


def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return src.read_raw_table(spark, folder, table)


def _clean(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return cleaning.clean_table(table, _raw(spark, folder, table))


# -- cleaning --


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, cleaned customer rows: defaults, median age, 0 < age <= 120, gender labels."""
    return cleaning.clean_customers(_raw(spark, folder, "customers"))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, cleaned product rows: defaults, mean price in cents, whole stock, no negatives."""
    return cleaning.clean_products(_raw(spark, folder, "products"))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, cleaned order rows: defaults, mean amounts, strict dates, payment and delivery text."""
    return cleaning.clean_orders(_raw(spark, folder, "orders"))


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, cleaned review rows: defaults, mean rating to one place, ratings 1 to 5, stripped text."""
    return cleaning.clean_reviews(_raw(spark, folder, "reviews"))


def rejected_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated customer rows cleaning drops (impossible age), with raw values and the failing age."""
    return cleaning.rejected_customers(_raw(spark, folder, "customers"))


def rejected_products(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated product rows cleaning drops, with raw values and the reason."""
    return cleaning.rejected_products(_raw(spark, folder, "products"))


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated order rows cleaning drops (missing or invalid date), with raw values."""
    return cleaning.rejected_orders(_raw(spark, folder, "orders"))


def rejected_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated review rows cleaning drops (rating outside 1 to 5), with raw values and the rounded rating."""
    return cleaning.rejected_reviews(_raw(spark, folder, "reviews"))


def clean_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all four tables by name and report each cleaned table's size; nothing is saved."""
    return src.dataset_profile(cleaning.clean_dataset(src.read_raw_tables(spark, folder)))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the raw tables, copies included."""
    raw = src.read_raw_tables(spark, folder)
    return src.dataset_profile({EXPORT_NAMES[k]: v for k, v in raw.items()})


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns a raw table's rule set needs but the table lacks (empty when all are present)."""
    missing = src.check_required_columns(spark, src.read_raw_tables(spark, folder))
    names = F.create_map(*[F.lit(x) for pair in EXPORT_NAMES.items() for x in pair])
    return missing.select(names[F.col("table")].alias("table"), "column")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order sheet without exact copies."""
    return dedup.distinct_rows(_raw(spark, folder, "orders"))


# -- single rules on raw rows (copies included) --


def normalize_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw customer row's gender next to its normalised label."""
    raw = _raw(spark, folder, "customers")
    return raw.select("customer_id", F.col("gender").alias("gender_raw"), fx.normalize_gender("gender").alias("gender"))


def normalize_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw order row's delivery flag next to its normalised text."""
    raw = _raw(spark, folder, "orders")
    return raw.select(
        "order_id", "loaded_at", F.col("delivered").alias("delivered_raw"),
        fx.normalize_delivered("delivered").alias("delivered"),
    )


def normalize_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw order row's payment method next to its stripped, title-cased text."""
    raw = _raw(spark, folder, "orders")
    return raw.select(
        "order_id", "loaded_at", F.col("payment_method").alias("payment_raw"),
        fx.normalize_payment_method("payment_method").alias("payment_method"),
    )


def strip_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw review with missing text defaulted and outer white space removed."""
    raw = _raw(spark, folder, "reviews")
    text = fx.strip_space(F.coalesce(F.col("review_text"), F.lit("No review text")))
    return raw.select("review_id", "created_at", text.alias("review_text"))


def round_money(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw order amount next to its value rounded to cents the way the reports round."""
    raw = _raw(spark, folder, "orders").where(F.col("order_value").isNotNull())
    return raw.select("order_id", "loaded_at", "order_value", fx.round_places("order_value", 2).alias("order_value_2"))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer rows with missing ids, genders and cities replaced by their defaults."""
    raw = _raw(spark, folder, "customers")
    filled = {
        "customer_id": F.coalesce(F.col("customer_id"), F.lit(0).cast("long")),
        "gender": F.coalesce(F.col("gender"), F.lit("Unknown")),
        "city": F.coalesce(F.col("city"), F.lit("Unknown")),
    }
    return raw.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in raw.columns])


def impute_mean_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order amounts with missing ones replaced by the mean of the known ones."""
    raw = _raw(spark, folder, "orders")
    mean = impute.column_mean(raw, "order_value")
    return raw.select("order_id", "customer_id", "loaded_at",
                      impute.fill_with(fx.nan_to_null("order_value"), mean).alias("order_value"))


def impute_median_age(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer ages with missing ones replaced by the exact median of the known ones."""
    raw = _raw(spark, folder, "customers")
    median = impute.column_median(raw, "age")
    return raw.select("customer_id", "signup_at", impute.fill_with(fx.nan_to_null("age"), median).alias("age"))


def filter_rating_range(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reviews whose rating lies between 1 and 5 inclusive, unrounded."""
    raw = _raw(spark, folder, "reviews")
    rating = F.col("rating")
    # Plain comparisons reach the Parquet scan; the NaN check stays as a row filter.
    return raw.where((rating >= 1.0) & (rating <= 5.0) & ~F.isnan(rating))


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows with a valid date or date-time, and the parsed time."""
    raw = _raw(spark, folder, "orders")
    parsed = raw.select("order_id", "loaded_at", "order_date", fx.parse_order_time("order_date").alias("order_time"))
    return parsed.where(F.col("order_time").isNotNull())


def age_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned customer row with its age band."""
    return reports.age_groups(_clean(spark, folder, "customers"))


# -- reports --


def rfm_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Report 01: recency, frequency, spend, segment and rank-sum score per ordering customer."""
    return reports.rfm_segmentation(_clean(spark, folder, "orders"))


def rfm_segmentation_vip_first(spark: SparkSession, folder: str) -> DataFrame:
    """Report 01 with the VIP rule applied first, so qualifying big spenders show as VIP."""
    return reports.rfm_segmentation(_clean(spark, folder, "orders"), vip_first=True)


def approx_rfm_score(spark: SparkSession, folder: str) -> DataFrame:
    """Report 01 with the score built from sketch-based ranks (bounded error, one pass)."""
    return reports.approx_rfm_score(_clean(spark, folder, "orders"))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Report 02: revenue per category and its share of the total."""
    return reports.top_categories(_clean(spark, folder, "orders"))


def demographics_detailed(spark: SparkSession, folder: str) -> DataFrame:
    """Report 03: spend on the full age band x gender x city grid."""
    return reports.demographics_detailed(_clean(spark, folder, "customers"), _clean(spark, folder, "orders"))


def demographics_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report 03 summary: spend per age band and its share."""
    return reports.demographics_summary(_clean(spark, folder, "customers"), _clean(spark, folder, "orders"))


def loyalty_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Report 04: mean spend per loyalty score and its third."""
    return reports.loyalty_levels(_clean(spark, folder, "customers"), _clean(spark, folder, "orders"))


def rating_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Report 05: mean order value and review-order pairs per rating."""
    return reports.rating_insights(
        _clean(spark, folder, "reviews"), _clean(spark, folder, "orders"), _clean(spark, folder, "customers")
    )


def customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Report 06: past spend, order count and spend third per ordering customer."""
    return reports.customer_ltv(_clean(spark, folder, "orders"))


def approx_ltv_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Report 06 with thirds split at sketch quantiles (exact away from the edges)."""
    return reports.approx_ltv_tiers(_clean(spark, folder, "orders"))


def churn_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report 07: last order, days since, Active or Inactive per ordering customer."""
    # No amount is read, so rows without a date need not reach the deduplication.
    raw = _raw(spark, folder, "orders")
    return reports.churn_status(cleaning.clean_orders(raw.where(fx.parse_order_time("order_date").isNotNull())))


def customer_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order, order count, spend and recency per ordering customer."""
    return reports.customer_order_facts(_clean(spark, folder, "orders"))


def vip_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The number of ordering customers and the exact 75th percentile of their spend."""
    return reports.vip_threshold(_clean(spark, folder, "orders"))


def approx_vip_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The number of ordering customers and a sketch estimate of the 75th percentile of spend."""
    return reports.approx_vip_threshold(_clean(spark, folder, "orders"))


def monetary_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each ordering customer's spend and its tie-averaged ascending rank."""
    return reports.monetary_rank(_clean(spark, folder, "orders"))


def shopper_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned customer row with its id's total spend (0 without orders)."""
    return reports.shopper_spend(_clean(spark, folder, "customers"), _clean(spark, folder, "orders"))


def review_order_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer with reviews and orders: both counts and their product."""
    return reports.review_order_pairs(_clean(spark, folder, "reviews"), _clean(spark, folder, "orders"))


def rating_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per rating: cleaned reviews and distinct reviewers."""
    return reports.rating_review_counts(_clean(spark, folder, "reviews"))


def unknown_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order customer ids with no cleaned customer row: order count and value."""
    return reports.unknown_customer_orders(_clean(spark, folder, "orders"), _clean(spark, folder, "customers"))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per known customer: order facts, segment, churn status and review activity."""
    return reports.customer_summary(
        _clean(spark, folder, "customers"), _clean(spark, folder, "orders"), _clean(spark, folder, "reviews")
    )


def conflicting_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids sent more than once with differing contents: versions and load times."""
    return reports.conflicting_order_ids(_raw(spark, folder, "orders"))


# -- jobs that write --


def _cleaned_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return cleaning.clean_dataset(src.read_raw_tables(spark, folder))


def clean_and_save(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the four raw tables and save them (with quarantines) under the output root."""
    from basketlens.plans import jobs

    return jobs.clean_and_save(spark, src.read_raw_tables(spark, folder), f"{output_root(spark)}/prepared")


def save_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Save the four cleaned tables and confirm each round trip."""
    from basketlens.plans import jobs

    return jobs.save_dataset(spark, _cleaned_tables(spark, folder), f"{output_root(spark)}/dataset")


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Save the cleaned orders as the preparation job does, then read them back by name."""
    from basketlens.sinks.tables import save_table

    root = f"{output_root(spark)}/scanned"
    save_table(cleaning.clean_orders(_raw(spark, folder, "orders")), root, "orders")
    return src.scan_table(spark, root, "orders")


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the category revenue report as CSV and read its lines back as text."""
    from basketlens.sinks.csv import export_csv as write_csv
    from basketlens.sinks.csv import read_csv_text

    report = reports.top_categories(_clean(spark, folder, "orders"))
    path = write_csv(report, f"{output_root(spark)}/export/02_top_categories")
    return read_csv_text(spark, path, report.columns)


def run_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write all eight reports as CSV from one load of the cleaned tables."""
    from basketlens.plans import jobs

    return jobs.run_all_reports(spark, _cleaned_tables(spark, folder), f"{output_root(spark)}/reports")


def resume_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the report folder up to date, rewriting only reports that are not current."""
    from basketlens.plans import jobs

    raw = src.read_raw_tables(spark, folder)
    fingerprint = jobs.files_fingerprint(spark, [src.raw_table_path(folder, table) for table in raw])
    return jobs.resume_reports(spark, cleaning.clean_dataset(raw), f"{output_root(spark)}/reports", fingerprint)


# -- exported workbooks --


def _workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/workbooks.parquet").select("file_name", "content")


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export workbooks, write one table per sheet name, and list sheet sizes."""
    from basketlens.plans import ingest

    return ingest.ingest_workbooks(spark, _workbook_files(spark, folder), f"{output_root(spark)}/ingested")


def ingest_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Export files that do not open as workbooks, with the reason."""
    from basketlens.sources import workbooks as wb

    return wb.workbook_errors(wb.decode_workbooks(_workbook_files(spark, folder)))


def list_workbook_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet names of every readable export file, in workbook order."""
    from basketlens.sources import workbooks as wb

    return wb.workbook_sheets(wb.decode_workbooks(_workbook_files(spark, folder))).orderBy("file_name", "position")


def catalog_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of every sheet in the export workbooks, with the kinds of values it holds."""
    from basketlens.sources import workbooks as wb

    return wb.column_catalog(wb.decode_workbooks(_workbook_files(spark, folder)))


def workbook_orders_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every data row of the files' orders sheets, typed, with file and row number."""
    from basketlens.schemas import RAW_TYPES, REQUIRED_COLUMNS
    from basketlens.sinks.tables import save_table
    from basketlens.sources import workbooks as wb

    decoded = wb.decode_workbooks(_workbook_files(spark, folder))
    columns = {c: RAW_TYPES["orders"][c] for c in REQUIRED_COLUMNS["orders"]}
    table = wb.sheet_table(decoded, "orders", columns, with_source=True)
    return spark.read.schema(table.schema).parquet(save_table(table, output_root(spark), "workbook_orders"))


def clean_and_inspect(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export workbooks, clean every table by name, and report cleaned sizes."""
    from basketlens.plans import ingest

    return ingest.clean_and_inspect(spark, _workbook_files(spark, folder))


def workbooks_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export workbooks, clean and save the four tables, and write the eight reports."""
    from basketlens.plans import ingest

    return ingest.workbooks_to_reports(spark, _workbook_files(spark, folder), f"{output_root(spark)}/from_workbooks")


# -- further reports --


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per category and month, with the change from the month before."""
    return reports.monthly_category_revenue(_clean(spark, folder, "orders"))


def payment_delivery_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and order share per payment method and delivery status."""
    return reports.payment_delivery_mix(_clean(spark, folder, "orders"))


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: products, prices and stock value beside orders and revenue."""
    return reports.category_performance(_clean(spark, folder, "products"), _clean(spark, folder, "orders"))


def review_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per word used in reviews: how many reviews use it and how they rate."""
    written = _raw(spark, folder, "reviews").withColumn("written", F.col("review_text").isNotNull())
    return reports.review_words(cleaning.clean_reviews(written).where("written"))


def product_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: review count, mean rating and share of low ratings."""
    return reports.product_review_summary(_clean(spark, folder, "products"), _clean(spark, folder, "reviews"))


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: the number of orders and the median days between them."""
    return customer_history.repeat_purchase_interval(_clean(spark, folder, "orders"))


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: how many customers moved from one segment to another."""
    return customer_history.segment_migration(_clean(spark, folder, "orders"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first order: the share of customers who order again in later months, and their spend."""
    return customer_history.cohort_retention(_clean(spark, folder, "orders"))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of order and month of report: the orders and revenue known at the end of the latter."""
    from basketlens.plans import restatements

    return restatements.revenue_restatements(_clean(spark, folder, "orders"))


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and week: the forecast number of orders in the last 91 days, from those before."""
    from basketlens.plans import sales_forecast as forecast

    return forecast.sales_forecast(_clean(spark, folder, "orders"))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unreviewed products per reviewing customer, from reviews up to 91 days before the latest."""
    from basketlens.plans import recommendations

    return recommendations.product_recommendations(_clean(spark, folder, "products"), _clean(spark, folder, "reviews"))


def resolve_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person behind the customer rows; the table ``person_of_customer`` is written beside it."""
    from basketlens.plans import people
    from basketlens.sinks.tables import save_table

    persons, owners = people.resolve_customers(_raw(spark, folder, "customers"))
    save_table(owners, output_root(spark), "person_of_customer")
    return persons


def churn_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: the forecast probability of placing no order in the last 91 days."""
    from basketlens.plans import churn_forecast as forecast

    return forecast.churn_forecast(_clean(spark, folder, "orders"), f"{output_root(spark)}/churn_model")


def reprocess_rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected orders recovered by reading their dates as DD/MM/YYYY, then as MM/DD/YYYY."""
    from basketlens.plans import jobs

    root = f"{output_root(spark)}/reprocessed"
    raw = _raw(spark, folder, "orders")
    jobs.clean_and_save(spark, {"orders": raw}, root)
    return jobs.reprocess_rejected_orders(spark, raw, root, ["dd/MM/yyyy", "MM/dd/yyyy"])


def publish_dashboard_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the dashboard table: every cleaned order with what is known of its customer."""
    from basketlens.plans import jobs

    orders, customers = _clean(spark, folder, "orders"), _clean(spark, folder, "customers")
    return jobs.publish_dashboard_orders(spark, orders, customers, output_root(spark))
