"""Fixed age bands used by the demographic reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands in report order, each with its lower bound (included) and upper bound
# (excluded): Young [0, 25), Adult [25, 40), Middle-aged [40, 60), Senior [60, 100).
AGE_GROUPS = [
    ("Young", 0, 25),
    ("Adult", 25, 40),
    ("Middle-aged", 40, 60),
    ("Senior", 60, 100),
]


def age_group(age: Column | str) -> Column:
    """The band holding ``age``; null for ages outside every band (100 and over)."""
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for label, low, high in AGE_GROUPS:
        cond = (age >= F.lit(low)) & (age < F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_group_order(group: Column | str) -> Column:
    """1-based position of a band in report order, for sorting."""
    group = F.col(group) if isinstance(group, str) else group
    return F.array_position(F.array(*[F.lit(label) for label, _, _ in AGE_GROUPS]), group)
