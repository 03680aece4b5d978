"""Dense keys 1..n in a stated order, without sending all rows through one task.

Spark has no global row order, so a dense numbering is built in three steps:
range-partition on the order columns and sort within each partition; tag every row with
its partition and its position there; then add the row counts of all earlier partitions.
The per-partition count table has one row per partition, so broadcasting it is safe.
The tagged rows feed both the counts and the numbering. Spark would compute them twice
(the count branch is column-pruned, so its range shuffle is not reused), and range
bounds sampled from shuffled input can differ between the two computations. So the
tagged rows are checkpointed to the shared checkpoint folder first: both uses then read
the same partitions, and a lost executor cannot renumber them.

Where the order starts with a whole number that few rows share, ``rank_by_number`` needs
neither the sampling nor the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import shared_root


def _order_columns(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def ordinal(df: DataFrame, order: list[str | Column], name: str, partitions: int | None = None,
            checkpoint: bool = True) -> DataFrame:
    """Add ``name`` = 1..n by ``order`` (ascending unless a Column says otherwise).

    ``order`` must be a total order (end it with a unique column) for the numbering to be
    deterministic. Ties are otherwise broken arbitrarily but still without gaps.
    """
    spark = df.sparkSession
    cols = _order_columns(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    if checkpoint:
        shared_root(spark)
        tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long"))
        .drop("_part", "_pos", "_first", "_before")
    )


def running_total(df: DataFrame, order: list[str], weight: Column, name: str, bits: int = 16) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows that come earlier in ``order``.

    ``order`` starts with a whole number that few rows share, such as a record number or a
    surrogate key. Rows whose number agrees but for its last ``bits`` bits form a bucket. Only
    the buckets' sums are added up in one place, and each row adds what stands before it in its
    own bucket, so rows move once and are never written. The bucket follows from the row
    alone, so a task that is repeated gives the same result.
    """
    bucket = F.shiftright(F.col(order[0]).cast("long"), bits)
    sums = df.groupBy(bucket.alias("_its")).agg(F.sum(weight).alias("_sum"))
    before = Window.orderBy("_its").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_its", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    earlier = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = df.withColumn("_bucket", bucket).withColumn("_within", F.coalesce(F.sum(weight).over(earlier), F.lit(0)))
    return placed.join(sums, F.col("_bucket").eqNullSafe(F.col("_its"))).withColumn(
        name, (F.col("_before") + F.col("_within")).cast("long")).drop("_bucket", "_within", "_its", "_before")


def rank_by_number(df: DataFrame, order: list[str], name: str, bits: int = 16) -> DataFrame:
    """Add ``name`` = 1..n by ``order``, which starts with a whole number that few rows share.

    Gives the same keys as ``ordinal`` without writing the rows, see ``running_total``.
    """
    return running_total(df, order, F.lit(1), name, bits).withColumn(name, F.col(name) + 1)


def ordinal_within(df: DataFrame, groups: list[str], order: list[str | Column], name: str,
                   partitions: int | None = None) -> DataFrame:
    """``name`` = 1..n within each group of ``groups``, by ``order``.

    A group may be arbitrarily large: numbering is global over (groups, order), then each
    group's first number is subtracted, found by a partial aggregation.
    """
    numbered = ordinal(df, [*groups, *order], "_global", partitions)
    starts = numbered.groupBy(*[F.col(g).alias(f"_start_{g}") for g in groups]).agg(
        F.min("_global").alias("_start"))
    cond = [F.col(g).eqNullSafe(F.col(f"_start_{g}")) for g in groups]
    return (
        numbered.join(starts, cond)
        .withColumn(name, F.col("_global") - F.col("_start") + 1)
        .drop("_global", "_start", *[f"_start_{g}" for g in groups])
    )


def max_key(df: DataFrame, key: str) -> DataFrame:
    """One row: ``max_id``, the largest ``key`` (0 when there is none), and ``rows``."""
    return df.agg(
        F.coalesce(F.max(key), F.lit(0)).cast("long").alias("max_id"),
        F.count(F.lit(1)).alias("rows"),
    )


def continue_keys(rows: DataFrame, existing: DataFrame, existing_key: str,
                  order: list[str | Column], name: str, number: Callable[..., DataFrame] = ordinal) -> DataFrame:
    """Number ``rows`` max(existing_key) + 1, + 2, ... by ``order``.

    ``number`` is ``ordinal`` or, where its conditions hold, ``rank_by_number``. The maximum is a
    one-row aggregate, joined as a broadcast constant.
    """
    top = existing.agg(F.coalesce(F.max(existing_key), F.lit(0)).cast("long").alias("_top"))
    numbered = number(rows, order, "_rank")
    return (
        numbered.crossJoin(F.broadcast(top))
        .withColumn(name, F.col("_top") + F.col("_rank"))
        .drop("_top", "_rank")
    )
