"""Fiscal-year dates written month/day/year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two digit month and day, four digit year, '/' separated, nothing else.
MDY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"


def parse_mdy_date(col: Column) -> Column:
    """'07/01/2022' and '7/1/2022' -> 2022-07-01; other forms and impossible dates -> null."""
    return F.when(col.rlike(MDY_PATTERN), F.try_to_date(col, "M/d/yyyy"))


def date_parts(date: Column) -> dict[str, Column]:
    """Calendar year, quarter, month and day of month of a date column."""
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
    }
