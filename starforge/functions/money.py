"""Currency text of the cost reports ('$1,234', '-$1,234.56', '1234') as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.text import parse_decimal


def parse_currency(col: Column, strict: bool = False) -> Column:
    """Remove every '$' and ',' and read the rest as a decimal number.

    Anything else (accounting form '(1,234)', a missing-value token, an empty rest) gives
    null. With ``strict=True`` a non-null amount that does not parse fails the job instead.
    """
    parsed = parse_decimal(F.regexp_replace(col, r"[$,]", ""))
    if not strict:
        return parsed
    return F.when(col.isNotNull() & parsed.isNull(), F.raise_error(
        F.concat(F.lit("unparseable amount: "), col)).cast("double")).otherwise(parsed)
