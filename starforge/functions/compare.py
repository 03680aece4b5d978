"""Row comparison helpers for slowly changing dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def changed_columns(pairs: list[tuple[str, Column, Column]]) -> Column:
    """Names, in the given order, of the (name, incoming, stored) pairs that differ.

    The comparison is exact and null-safe: null equals null, null differs from any value.
    """
    flags = [F.when(~new.eqNullSafe(old), F.lit(name)) for name, new, old in pairs]
    return F.array_compact(F.array(*flags))


def composite_label(*cols: Column, sep: str = "_") -> Column:
    """Key columns joined with ``sep`` as one text label (null if any part is null).

    A label is for display only: different keys can share one ('A_B'+'C' vs 'A'+'B_C').
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(c.cast("string"))
    return F.concat(*parts)
