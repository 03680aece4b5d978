"""Column expressions: every function takes and returns pyspark Columns and stays JVM-side."""

from starforge.functions.text import (
    DECIMAL_PATTERN,
    MISSING_TOKENS,
    WAGE_MARKERS,
    is_missing,
    null_markers,
    parse_decimal,
    parse_digits,
)
from starforge.functions.money import parse_currency
from starforge.functions.dates import date_parts, parse_mdy_date
from starforge.functions.measures import safe_ratio
from starforge.functions.compare import changed_columns, composite_label

__all__ = [
    "DECIMAL_PATTERN",
    "MISSING_TOKENS",
    "WAGE_MARKERS",
    "changed_columns",
    "composite_label",
    "date_parts",
    "is_missing",
    "null_markers",
    "parse_currency",
    "parse_decimal",
    "parse_digits",
    "parse_mdy_date",
    "safe_ratio",
]
