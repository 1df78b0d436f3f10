"""Scalar column expressions: exact rounding, calendar parts, text normalisation, documents."""
from etoile.functions.expressions import (
    PASS_MARK,
    cents,
    mean_of_cents,
    micros_between,
    normalized_operation,
    normalized_sex,
    normalized_type,
    null_rate,
    passed,
    percentage,
    rounded_ratio,
    school_year,
    semester,
    utc_day,
    whole_days_between,
)

__all__ = [
    "PASS_MARK",
    "cents",
    "mean_of_cents",
    "micros_between",
    "normalized_operation",
    "normalized_sex",
    "normalized_type",
    "null_rate",
    "passed",
    "percentage",
    "rounded_ratio",
    "school_year",
    "semester",
    "utc_day",
    "whole_days_between",
]
