"""Cleaning operators: incomplete lines, markers, repeated lines, keep-first and medians.

Row order is an explicit column (the landing position of a line). "First" always means the
smallest value of that column, found by a partial aggregation (``min_by``), never by which
row a task happens to see first, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import MISSING_TOKENS, WAGE_MARKERS, is_missing, null_markers
from starforge.operators.quantiles import exact_median_columns
from starforge.session import shared_root


def drop_incomplete(df: DataFrame, cols: list[str], tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Drop every line with a missing cell (null or a missing-value token) in ``cols``."""
    cond = None
    for c in cols:
        miss = is_missing(F.col(c), tokens)
        cond = miss if cond is None else (cond | miss)
    return df.where(~cond) if cond is not None else df


def change_alike(df: DataFrame, cols: list[str], change: Callable[[Column], Column]) -> DataFrame:
    """Replace every column of ``cols``, all of one type, by ``change`` of it.

    The cells of a row go through ``change`` as one array. A long list of single expressions
    would become one generated method too long for the JVM to compile, so that it runs
    interpreted, several times slower.
    """
    changed = F.transform(F.array(*[F.col(c) for c in cols]), change)
    return df.withColumn("_changed", changed).withColumns(
        {c: F.col("_changed")[i] for i, c in enumerate(cols)}).drop("_changed")


def markers_to_null(df: DataFrame, cols: list[str], markers: tuple[str, ...] = WAGE_MARKERS) -> DataFrame:
    """Null the cells of ``cols`` that are exactly one of ``markers``."""
    return df.withColumns({c: null_markers(F.col(c), markers) for c in cols})


def distinct_first(df: DataFrame, cols: list[str], order: str, count_as: str | None = None) -> DataFrame:
    """One row per group of lines equal in all ``cols`` (nulls equal): the smallest ``order``.

    The grouping columns are the whole row, so the kept row needs no join back; partial
    aggregation collapses copies before the shuffle, however many copies one line has.
    """
    aggs = [F.min(order).alias(order)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*cols).agg(*aggs)


def keep_first(df: DataFrame, keys: list[str], order: str, values: list[str],
               first_as: str | None = None, count_as: str | None = None) -> DataFrame:
    """One row per key: ``values`` of the row with the smallest ``order``.

    ``first_as`` names the kept row's order value; ``count_as`` counts the rows per key.
    """
    picked = F.min_by(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("_first")
    aggs: list[Column] = [picked]
    if first_as:
        aggs.append(F.min(order).alias(first_as))
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values],
                      *[c for c in (first_as, count_as) if c])


def column_medians(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Exact median of each column (nulls ignored; even counts average the middle pair).

    One row per group of ``by`` (one row overall without it), columns named as ``cols``.
    Computed without gathering a group into one task (see ``operators.quantiles``).
    """
    return exact_median_columns(df, cols, by)


def column_null_counts(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Number of nulls of each column, per group of ``by``."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    return df.groupBy(*(by or [])).agg(*aggs)


def impute_medians(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Fill the nulls of ``cols`` with the column's exact median over the same group.

    The median table has one row per group (per yearly drop), so it is small by
    construction; without groups it is a single row and is broadcast. It is stored, as what
    reads the result several times would otherwise find the medians anew each time.
    """
    shared_root(df.sparkSession)
    medians = column_medians(df, cols, by).select(
        *(by or []), *[F.col(c).alias(f"_median_{c}") for c in cols]
    ).coalesce(1).checkpoint(eager=True)
    if by:
        # One row per group (per drop): small by construction, so broadcast.
        joined = df.join(F.broadcast(medians), by, "left")
    else:
        joined = df.crossJoin(F.broadcast(medians))
    return joined.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_median_{c}")) for c in cols}
    ).drop(*[f"_median_{c}" for c in cols]).select(*df.columns)


def head_rows(df: DataFrame, n: int, order: str) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-n: each task keeps n, then one merge)."""
    return df.orderBy(order).limit(n)
