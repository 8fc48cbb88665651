"""Column expressions: text normalisation, money rounding, date parsing and bucketing.

Every helper returns a ``pyspark.sql.Column`` built from built-in Spark functions,
so the work stays inside the JVM and whole-stage code generation.
"""

from basketlens.functions.dates import elapsed_days, parse_order_time
from basketlens.functions.numbers import (
    cents_to_amount,
    nan_to_null,
    round_places,
    to_cents,
    truncate_to_long,
)
from basketlens.functions.text import (
    normalize_delivered,
    normalize_gender,
    normalize_payment_method,
    strip_space,
    title_case,
)
from basketlens.functions.buckets import AGE_GROUPS, age_group, age_group_order

__all__ = [
    "AGE_GROUPS",
    "age_group",
    "age_group_order",
    "cents_to_amount",
    "elapsed_days",
    "nan_to_null",
    "normalize_delivered",
    "normalize_gender",
    "normalize_payment_method",
    "parse_order_time",
    "round_places",
    "strip_space",
    "title_case",
    "to_cents",
    "truncate_to_long",
]
