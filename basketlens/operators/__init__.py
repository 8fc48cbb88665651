"""Reusable DataFrame operators: deduplication, imputation, exact ranking and joins."""

from basketlens.operators.dedup import distinct_rows
from basketlens.operators.impute import column_mean, column_median, fill_with
from basketlens.operators.ranking import (
    ValuePositions,
    approx_average_rank,
    approx_quantile,
    approx_tiers,
)

__all__ = [
    "ValuePositions",
    "approx_average_rank",
    "approx_quantile",
    "approx_tiers",
    "column_mean",
    "column_median",
    "distinct_rows",
    "fill_with",
]
