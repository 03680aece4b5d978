"""Ratios that never produce infinity or NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is zero or null."""
    return F.when(denominator != 0, numerator / denominator)
