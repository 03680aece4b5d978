"""Missing-value tokens, whole-cell markers and strict number reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a spreadsheet-style reader treats as a missing value (compared exactly,
# case and spaces count). A line holding one of these in a feed column is incomplete.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Whole-cell markers of the wage statistics: '#' = top-coded, '*' = not available.
WAGE_MARKERS = ("#", "*")

# A plain decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent, optional surrounding white space. Nothing else.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

_DIGITS_PATTERN = r"^[0-9]+$"


def is_missing(col: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when the cell is null or exactly one of the missing-value tokens."""
    return col.isNull() | col.isin(*tokens)


def null_markers(col: Column, markers: tuple[str, ...] = WAGE_MARKERS) -> Column:
    """Null a cell that is exactly one of the markers; any other text stays as it is."""
    return F.when(~col.isin(*markers) | col.isNull(), col)


def parse_decimal(col: Column) -> Column:
    """Read text as a double when it is a plain decimal number, else null."""
    return F.when(col.rlike(DECIMAL_PATTERN), F.trim(col, F.lit(" \t\n\r\f")).cast("double"))


def parse_digits(col: Column, what: str, to: str = "int") -> Column:
    """Read an all-digit code as an integer; any other non-null text fails the job.

    Leading zeros are lost ('010001' -> 10001). Null stays null.
    """
    return F.when(col.isNull(), F.lit(None).cast(to)).when(
        col.rlike(_DIGITS_PATTERN), col.cast(to)
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not all digits: "), col)).cast(to)
    )
