"""Cleaning rule sets for the four sheets, and their quarantine of dropped rows.

Each table is first deduplicated on whole rows, once, on the raw values: rows that
only become equal after normalisation both stay. Imputation statistics (mean or
median) are taken over all deduplicated rows, including rows the range checks then
drop. Rounding and truncation happen before the range checks, so a rating of 5.04
is kept as 5.0 and an age of 0.9 is dropped as 0.

Every rule set is written once as a ``RuleSet``: the cleaned value of each touched
column plus a ``reason`` that is null for kept rows. ``clean_*`` keeps the rows
without a reason; ``rejected_*`` returns the others with their raw values, so every
deduplicated row lands in exactly one of the two.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.dates import parse_order_time
from basketlens.functions.numbers import nan_to_null, round_places, truncate_to_long
from basketlens.functions.text import (
    normalize_delivered,
    normalize_gender,
    normalize_payment_method,
    strip_space,
)
from basketlens.operators.dedup import after_dedup, distinct_rows
from basketlens.operators.impute import column_mean, column_median

@dataclass
class RuleSet:
    """Cleaned expressions for one deduplicated table.

    ``cleaned`` maps column names to their cleaned values (other columns pass through
    unchanged); ``reason`` is null for rows that are kept; ``used`` holds the values
    a rejected row failed on, reported beside its raw values.
    """

    rows: DataFrame
    cleaned: dict[str, Column]
    reason: Column
    used: dict[str, Column] = field(default_factory=dict)

    def kept(self) -> DataFrame:
        cols = [self.cleaned[c].alias(c) if c in self.cleaned else F.col(c) for c in self.rows.columns]
        return self.rows.where(after_dedup(self.reason.isNull())).select(*cols)

    def rejected(self) -> DataFrame:
        extra = [e.alias(k) for k, e in self.used.items()]
        return self.rows.where(after_dedup(self.reason.isNotNull())).select(
            *self.rows.columns, *extra, self.reason.alias("reason")
        )


def _id(df: DataFrame, name: str, default: int = 0) -> Column:
    """A whole-number id with nulls set to ``default``; fractional input is truncated."""
    c = F.col(name)
    if not isinstance(df.schema[name].dataType, T.IntegralType):
        c = truncate_to_long(nan_to_null(c.cast("double")))
    return F.coalesce(c.cast("long"), F.lit(default).cast("long"))


def _number(name: str) -> Column:
    return nan_to_null(F.col(name).cast("double"))


def customer_rules(rows: DataFrame) -> RuleSet:
    """Customers: default ids and text, median age, mean loyalty, 0 < age <= 120, gender labels."""
    median_age = column_median(rows, "age")
    age = truncate_to_long(F.coalesce(_number("age"), median_age))
    loyalty = round_places(F.coalesce(_number("loyalty_score"), column_mean(rows, "loyalty_score")), 1)
    keep = F.coalesce((age > 0) & (age <= 120), F.lit(False))
    return RuleSet(
        rows=rows,
        cleaned={
            "customer_id": _id(rows, "customer_id"),
            "gender": normalize_gender("gender"),
            "age": age,
            "city": F.coalesce(F.col("city"), F.lit("Unknown")),
            "loyalty_score": loyalty,
        },
        reason=F.when(~keep, F.lit("age_out_of_range")),
        used={"age_used": age},
    )


def product_rules(rows: DataFrame) -> RuleSet:
    """Products: default ids and names, mean price rounded to cents, whole stock, no negatives."""
    price = round_places(F.coalesce(_number("price"), column_mean(rows, "price")), 2)
    stock = truncate_to_long(F.coalesce(_number("stock"), F.lit(0.0)))
    keep = F.coalesce((price >= 0) & (stock >= 0), F.lit(False))
    return RuleSet(
        rows=rows,
        cleaned={
            "product_id": _id(rows, "product_id"),
            "product_name": F.coalesce(F.col("product_name"), F.lit("Unknown Product")),
            "category": F.coalesce(F.col("category"), F.lit("Uncategorized")),
            "price": price,
            "stock": stock,
        },
        reason=F.when(~keep, F.when(price < 0, F.lit("negative_price")).otherwise(F.lit("negative_stock"))),
    )


def order_rules(rows: DataFrame, mean_value: Column | None = None, order_time: Column | None = None) -> RuleSet:
    """Orders: default ids and text, mean amount in cents, strict dates, payment and delivery text.

    ``mean_value`` replaces the mean of ``rows`` when the statistic is kept elsewhere,
    as in the order stream, where it covers every row received so far. ``order_time`` reads
    the order's time where ``order_date`` in one of the usual forms is not all there is.
    """
    if order_time is None:
        order_time = parse_order_time("order_date")
    if mean_value is None:
        mean_value = column_mean(rows, "order_value")
    value = round_places(F.coalesce(_number("order_value"), mean_value), 2)
    return RuleSet(
        rows=rows,
        cleaned={
            "order_id": _id(rows, "order_id"),
            "customer_id": _id(rows, "customer_id"),
            "order_date": order_time,
            "product_category": F.coalesce(F.col("product_category"), F.lit("Unknown")),
            "order_value": value,
            "payment_method": normalize_payment_method("payment_method"),
            "delivered": normalize_delivered("delivered"),
        },
        reason=F.when(order_time.isNull(), F.lit("invalid_date")),
    )


def review_rules(rows: DataFrame) -> RuleSet:
    """Reviews: default ids and text, mean rating to one place, 1 <= rating <= 5, stripped text."""
    rating = round_places(F.coalesce(_number("rating"), column_mean(rows, "rating")), 1)
    keep = F.coalesce((rating >= 1) & (rating <= 5), F.lit(False))
    return RuleSet(
        rows=rows,
        cleaned={
            "review_id": _id(rows, "review_id"),
            "customer_id": _id(rows, "customer_id"),
            "product_id": _id(rows, "product_id"),
            "rating": rating,
            "review_text": strip_space(F.coalesce(F.col("review_text").cast("string"), F.lit("No review text"))),
        },
        reason=F.when(~keep, F.lit("rating_out_of_range")),
        used={"rating_used": rating},
    )


RULES = {
    "customers": customer_rules,
    "products": product_rules,
    "orders": order_rules,
    "reviews": review_rules,
}


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicated, cleaned customer rows (repeated customer ids stay)."""
    return customer_rules(distinct_rows(raw)).kept()


def clean_products(raw: DataFrame) -> DataFrame:
    """Deduplicated, cleaned product rows."""
    return product_rules(distinct_rows(raw)).kept()


def clean_orders(raw: DataFrame) -> DataFrame:
    """Deduplicated, cleaned order rows; undated rows are dropped, refunds stay."""
    return order_rules(distinct_rows(raw)).kept()


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Deduplicated, cleaned review rows with ratings from 1 to 5."""
    return review_rules(distinct_rows(raw)).kept()


def rejected_customers(raw: DataFrame) -> DataFrame:
    """Deduplicated customer rows dropped for an impossible age, raw values kept."""
    return customer_rules(distinct_rows(raw)).rejected()


def rejected_products(raw: DataFrame) -> DataFrame:
    """Deduplicated product rows dropped for a negative price or stock, raw values kept."""
    return product_rules(distinct_rows(raw)).rejected()


def rejected_orders(raw: DataFrame) -> DataFrame:
    """Deduplicated order rows dropped for a missing or invalid date, raw values kept."""
    return order_rules(distinct_rows(raw)).rejected()


def recover_orders(raw: DataFrame, formats: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rejected orders, read again with further date ``formats``: those recovered, and the rest.

    A format such as ``dd/MM/yyyy`` has to fit the whole text and give a real date; the first
    that does wins. Recovered rows are cleaned like all others, at midnight of their date; the
    rest keep their raw values and reason.
    """
    text = F.col("order_date")
    tries = [F.when(F.length(text) == len(f), F.try_to_date(text, f)).cast("timestamp_ntz") for f in formats]
    read_again = F.coalesce(*tries, F.lit(None).cast("timestamp_ntz"))
    rules = order_rules(distinct_rows(raw), order_time=F.when(parse_order_time("order_date").isNull(), read_again))
    unread = parse_order_time("order_date").isNull()
    left = RuleSet(rules.rows.where(unread), rules.cleaned, rules.reason)
    return rules.kept(), left.rejected()


def rejected_reviews(raw: DataFrame) -> DataFrame:
    """Deduplicated review rows dropped for a rating outside 1 to 5, raw values kept."""
    return review_rules(distinct_rows(raw)).rejected()


def clean_table(name: str, raw: DataFrame) -> DataFrame:
    """Deduplicate ``raw`` and apply the rule set its exact name selects, if any."""
    rows = distinct_rows(raw)
    rule = RULES.get(name)
    return rule(rows).kept() if rule else rows


def clean_dataset(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean every table by name; names match exactly, so ``Customers`` is only deduplicated."""
    return {name: clean_table(name, df) for name, df in tables.items()}
