"""Exact medians and quantiles that never gather a group into one task.

``median`` in Spark keeps, per group, one buffer entry per distinct value inside a single
task, so one hot group must fit in memory. Here the values are first reduced to
(group, value, count) by a partial aggregation, range-partitioned on (group, value) so
every partition holds a bounded slice, and the two middle ranks of each group are found
from per-partition counts: a small table of at most (partitions + groups) rows gives each
slice's starting rank, and only inside a slice are counts accumulated row by row.
The result equals ``median`` (the middle value, or the two middle values interpolated).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import shared_root


def long_values(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    """(by..., column, value) for every non-null value of ``cols``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                                for c in cols]))
    return df.select(*by, pairs.alias("_p")).select(*by, "_p.column", "_p.value").where(
        F.col("value").isNotNull())


def exact_quantiles(df: DataFrame, cols: list[str], by: list[str] | None = None,
                    fractions: tuple[float, ...] = (0.5,), partitions: int | None = None) -> DataFrame:
    """One row per group of ``by``, column and fraction: (by..., column, fraction, value, n).

    A fraction ``p`` of ``n`` values sits at 0-based position ``p * (n - 1)``; between two
    neighbouring values it is interpolated linearly, as Spark's ``percentile`` does.
    """
    by = list(by or [])
    spark = df.sparkSession
    keys = [*by, "column"]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    freq = long_values(df, cols, by).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    shared_root(spark)
    # Frozen so the slice counts and the slices themselves come from the same partitions.
    ranged = (freq.repartitionByRange(n_parts, *keys, "value")
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    slices = ranged.groupBy("_part", *keys).agg(F.sum("n").alias("_slice_n"))
    ahead = Window.partitionBy(*[F.col(k) for k in keys]).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*[F.col(k) for k in keys])
    position = F.col("fraction") * (F.col("_total") - 1)
    slices = slices.select(
        "_part", *keys, "_slice_n",
        F.coalesce(F.sum("_slice_n").over(ahead), F.lit(0)).alias("_before"),
        F.sum("_slice_n").over(whole).alias("_total"),
    ).withColumn("fraction", F.explode(F.array(*[F.lit(float(f)) for f in fractions]))).withColumns({
        "_lo": (F.floor(position) + 1).cast("long"),
        "_hi": (F.ceil(position) + 1).cast("long"),
        "_weight": position - F.floor(position),
    })
    in_slice = (F.col("_lo").between(F.col("_before") + 1, F.col("_before") + F.col("_slice_n"))
                | F.col("_hi").between(F.col("_before") + 1, F.col("_before") + F.col("_slice_n")))
    # At most two slices per group, column and fraction are opened, each a bounded range of
    # values; their list has at most two rows per group, column and fraction, so it is broadcast.
    renamed = {k: f"_key{i}" for i, k in enumerate(keys)}
    wanted = F.broadcast(slices.where(in_slice).withColumnsRenamed(renamed))
    # Group keys may be null; a null group is a group like any other.
    opened = ranged.join(wanted, [ranged["_part"] == wanted["_part"]]
                         + [ranged[k].eqNullSafe(wanted[v]) for k, v in renamed.items()]).drop(
        wanted["_part"], *renamed.values())
    running = Window.partitionBy("_part", *keys, "fraction").orderBy("value").rowsBetween(
        Window.unboundedPreceding, 0)
    cum = opened.withColumn("_end", F.col("_before") + F.sum("n").over(running)).withColumn(
        "_start", F.col("_end") - F.col("n") + 1)
    picks = cum.where(F.col("_lo").between(F.col("_start"), F.col("_end"))
                      | F.col("_hi").between(F.col("_start"), F.col("_end")))
    lo_val = F.max(F.when(F.col("_lo").between(F.col("_start"), F.col("_end")), F.col("value")))
    hi_val = F.max(F.when(F.col("_hi").between(F.col("_start"), F.col("_end")), F.col("value")))
    return picks.groupBy(*keys, "fraction").agg(
        lo_val.alias("_lo_v"), hi_val.alias("_hi_v"), F.first("_weight").alias("_w"),
        F.first("_total").alias("n"),
    ).select(*keys, "fraction",
             (F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) * F.col("_w")).alias("value"), "n")


def exact_medians(df: DataFrame, cols: list[str], by: list[str] | None = None,
                  partitions: int | None = None) -> DataFrame:
    """One row per group of ``by`` and column: (by..., column, median, n)."""
    by = list(by or [])
    return exact_quantiles(df, cols, by, (0.5,), partitions).select(
        *by, "column", F.col("value").alias("median"), "n")


def exact_median_columns(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Exact medians as one row per group with one column per input column (null when a
    column has no value in the group)."""
    by = list(by or [])
    long = exact_medians(df, cols, by)
    groups = df.select(*by).distinct() if by else df.sparkSession.range(1).select()
    wide = long.groupBy(*by).pivot("column", cols).agg(F.first("median")) if by else \
        long.groupBy().pivot("column", cols).agg(F.first("median"))
    out = groups.join(wide, by, "left") if by else groups.crossJoin(wide) if wide.columns else groups
    return out.select(*by, *[F.col(c).cast("double").alias(c) if c in wide.columns else
                             F.lit(None).cast("double").alias(c) for c in cols])
