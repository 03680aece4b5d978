"""Slowly changing dimensions of types 0, 1 and 2 as joins and unions.

A merge reads the stored dimension and one batch and returns the whole new dimension;
the caller writes it as a new table version. Keys of the batch are classified by one
aggregate over the stored rows and one join, whatever the sizes involved:

* new      - the natural key has no stored row;
* updated  - a tracked column differs (exactly, null-safely) from the current version,
             or the key has stored rows but none current;
* matched  - otherwise.

The current version of a key is its current row with the largest surrogate key. Closed
versions never change; only current rows of updated keys are expired. Inserted rows get
keys above the stored maximum: new keys first, then updated ones, each by the order of
their first batch line.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.compare import changed_columns
from starforge.operators.keys import continue_keys, rank_by_number
from starforge.plans.model import OPEN_END, DimensionSpec


class MergeResult(NamedTuple):
    dimension: DataFrame
    report: DataFrame


def rename_stored(stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """A stored snake_case dimension under the warehouse column names, in spec order."""
    names = dict(spec.stored_names)
    return stored.select(*[F.col(src).alias(names.get(src, src)) for src in stored.columns]).select(
        *spec.columns)


def _keys_known(spec: DimensionSpec) -> Column:
    cond = F.lit(True)
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def key_status(stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per stored natural key: version count, current-row count and the current version.

    Rows with a null key column belong to no key. One partial aggregation, so a key with
    very many versions is combined before the shuffle.
    """
    is_current = F.col(spec.current) == F.lit(True)
    current_sk = F.when(is_current, F.col(spec.surrogate))
    return stored.where(_keys_known(spec)).groupBy(*spec.keys).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.count(current_sk).alias("_current_rows"),
        F.max_by(F.struct(*[F.col(t) for t in spec.tracked]), current_sk).alias("_current"),
        F.max(current_sk).alias("_current_sk"),
    )


def classify(stored: DataFrame, batch: DataFrame, spec: DimensionSpec,
             order: str = "first_record_no") -> DataFrame:
    """Batch keys with ``change_type`` and ``changed_columns`` against the stored dimension."""
    status = key_status(stored, spec)
    joined = batch.join(status, list(spec.keys), "left")
    has_current = F.col("_current_sk").isNotNull()
    diff = changed_columns([(t, F.col(t), F.col(f"_current.{t}")) for t in spec.tracked])
    change_type = (
        F.when(F.col("_versions").isNull(), F.lit("new"))
        .when(~has_current | (F.size(diff) > 0), F.lit("updated"))
        .otherwise(F.lit("matched"))
    )
    empty = F.array().cast("array<string>")
    return joined.select(
        *spec.keys, *spec.tracked, order,
        change_type.alias("change_type"),
        F.when(has_current & F.col("_versions").isNotNull(), diff).otherwise(empty).alias("changed_columns"),
    )


def _insert_rows(rows: DataFrame, stored: DataFrame, spec: DimensionSpec, as_of: str,
                 order: list) -> DataFrame:
    """``order`` starts with the number of a batch line."""
    keyed = continue_keys(rows, stored, spec.surrogate, order, spec.surrogate, rank_by_number)
    return keyed.withColumns({
        spec.effective: F.lit(as_of).cast("date"),
        spec.expiration: F.lit(OPEN_END).cast("date"),
        spec.current: F.lit(True),
    }).select(*spec.columns)


def initial_insert(batch: DataFrame, stored: DataFrame, spec: DimensionSpec, as_of: str,
                   order: str = "first_record_no") -> DataFrame:
    """Every batch row as a current version, keys continuing above ``stored`` (1..n if empty)."""
    return _insert_rows(batch, stored, spec, as_of, [order, *spec.keys])


def scd2_merge(stored: DataFrame, batch: DataFrame, spec: DimensionSpec, as_of: str,
               order: str = "first_record_no", report: DataFrame | None = None) -> MergeResult:
    """Type 2: expire current rows of updated keys at ``as_of`` and insert new versions.

    ``batch`` holds one row per natural key with the tracked columns and ``order``.
    Returns the whole new dimension and the per-key change report. The merge reads the
    report several times; pass it as ``report`` if it has been written already.
    """
    report = classify(stored, batch, spec, order) if report is None else report
    updated = report.where(F.col("change_type") == "updated").select(*spec.keys).withColumn("_expire", F.lit(True))
    is_current = F.col(spec.current) == F.lit(True)
    expire = F.coalesce(F.col("_expire"), F.lit(False)) & is_current
    kept = (
        stored.join(updated, list(spec.keys), "left")
        .withColumns({
            spec.expiration: F.when(expire, F.lit(as_of).cast("date")).otherwise(F.col(spec.expiration)),
            spec.current: F.when(expire, F.lit(False)).otherwise(F.col(spec.current)),
        })
        .select(*spec.columns)
    )
    # Above all new keys, each group in the order of its lines.
    place = F.when(F.col("change_type") == "updated", F.lit(1 << 62)).otherwise(F.lit(0)) + F.col(order)
    inserts = report.where(F.col("change_type") != "matched").withColumn("_place", place)
    inserted = _insert_rows(inserts, stored, spec, as_of, ["_place", *spec.keys])
    return MergeResult(kept.unionByName(inserted), report)


def versions_of(sightings: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The type 2 versions that batches give in date order, whatever order they came in.

    ``sightings`` has one row per natural key and batch: the key, the tracked columns and the
    batch's date as the effective date. A version starts where a tracked column differs from
    the key's batch before. The window sees one key's batches.
    """
    dates = Window.partitionBy(*spec.keys).orderBy(spec.effective)
    tracked = F.struct(*spec.tracked)
    starts = sightings.withColumn("_before", F.lag(tracked).over(dates)).where(
        F.col("_before").isNull() | ~tracked.eqNullSafe(F.col("_before"))).drop("_before")
    following = F.lead(spec.effective).over(dates)
    return starts.withColumns({spec.expiration: F.coalesce(following, F.lit(OPEN_END).cast("date")),
                               spec.current: following.isNull()})


def scd2_backfill(stored: DataFrame, sightings: DataFrame, spec: DimensionSpec,
                  concerned: DataFrame | None = None) -> DataFrame:
    """Rewrite the history of the keys in ``sightings``, which holds all their batches.

    ``concerned`` may name further keys, whose versions disappear. Other keys stay as they are. A version that starts when a stored one did keeps its
    surrogate key, so facts still find it; others get keys above the stored maximum.
    """
    concerned = sightings.select(*spec.keys).distinct() if concerned is None else concerned
    untouched = stored.join(concerned, list(spec.keys), "left_anti")
    start = [*spec.keys, spec.effective]
    known = stored.groupBy(*start).agg(F.max(spec.surrogate).alias(spec.surrogate))
    versions = versions_of(sightings, spec).join(known, start, "left")
    kept = versions.where(F.col(spec.surrogate).isNotNull())
    fresh = continue_keys(versions.where(F.col(spec.surrogate).isNull()).drop(spec.surrogate), stored,
                          spec.surrogate, start, spec.surrogate)
    return untouched.select(*spec.columns).unionByName(kept.select(*spec.columns)).unionByName(fresh.select(*spec.columns))


def scd1_merge(stored: DataFrame, batch: DataFrame, spec: DimensionSpec,
               order: str = "first_record_no") -> MergeResult:
    """Type 1: overwrite tracked columns of stored keys in place; insert new keys.

    New keys get the stored maximum + their rank by ``order``. Stored keys absent from the
    batch stay as they are.
    """
    incoming = batch.select(*spec.keys, *[F.col(t).alias(f"_new_{t}") for t in spec.tracked],
                            F.lit(True).alias("_seen"))
    kept = stored.join(incoming, list(spec.keys), "left").withColumns(
        {t: F.when(F.col("_seen"), F.col(f"_new_{t}")).otherwise(F.col(t)) for t in spec.tracked}
    ).select(*spec.columns)
    fresh = batch.join(stored.select(*spec.keys), list(spec.keys), "left_anti")
    inserted = continue_keys(fresh, stored, spec.surrogate, [order, *spec.keys], spec.surrogate, rank_by_number)
    report = batch.join(stored.select(*spec.keys, *[F.col(t).alias(f"_old_{t}") for t in spec.tracked],
                                      F.lit(True).alias("_stored")), list(spec.keys), "left").select(
        *spec.keys, order,
        F.when(F.col("_stored").isNull(), "new").when(
            F.size(changed_columns([(t, F.col(t), F.col(f"_old_{t}")) for t in spec.tracked])) > 0,
            "updated").otherwise("matched").alias("change_type"),
        F.when(F.col("_stored").isNotNull(), changed_columns(
            [(t, F.col(t), F.col(f"_old_{t}")) for t in spec.tracked])).otherwise(
            F.array().cast("array<string>")).alias("changed_columns"),
    )
    return MergeResult(kept.unionByName(inserted.select(*spec.columns)), report)


def scd0_load(stored: DataFrame, batch: DataFrame, spec: DimensionSpec, as_of: str,
              order: str = "first_record_no") -> DataFrame:
    """Type 0: an empty dimension takes the whole batch; a non-empty one stays as it is."""
    if stored.isEmpty():
        return initial_insert(batch, stored, spec, as_of, order)
    return stored.select(*spec.columns)


def current_snapshot(stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per natural key with a current row: the current row with the largest surrogate key
    and ``current_rows``, how many current rows the key has."""
    is_current = F.col(spec.current) == F.lit(True)
    others = [c for c in spec.columns if c not in spec.keys and c != spec.surrogate]
    return (
        stored.where(is_current & _keys_known(spec))
        .groupBy(*spec.keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(spec.surrogate)).alias("_row"),
             F.max(spec.surrogate).alias(spec.surrogate),
             F.count(F.lit(1)).alias("current_rows"))
        .select(*spec.keys, spec.surrogate, *[F.col(f"_row.{c}").alias(c) for c in others], "current_rows")
    )


def integrity_violations(stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rows breaking the type 2 invariants, one row per (surrogate key, violation).

    * multiple_current - a current row whose key has another current row;
    * overlap          - validity [effective, expiration) meets another row of its key;
    * bad_range        - expiration not after effective;
    * flag             - current but not open-ended, or closed but open-ended.

    Null dates or flags are no violation. Overlaps use one ordered pass per key (running
    maximum of earlier ends, next start) instead of pairing rows, so a key with many
    versions costs a sort, not a square.
    """
    eff, exp, cur, sk = (F.col(spec.effective), F.col(spec.expiration), F.col(spec.current),
                         F.col(spec.surrogate))
    open_end = F.lit(OPEN_END).cast("date")
    keyed = stored.where(_keys_known(spec))

    by_key = Window.partitionBy(*spec.keys)
    multiple = keyed.withColumn(
        "_n", F.count(F.when(cur == F.lit(True), F.lit(1))).over(by_key)
    ).where((cur == F.lit(True)) & (F.col("_n") > 1)).select(sk.alias("id"), F.lit("multiple_current").alias("violation"))

    ranged = keyed.where(eff.isNotNull() & exp.isNotNull() & (exp > eff))
    ordered = Window.partitionBy(*spec.keys).orderBy(eff, sk)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    overlap = ranged.withColumns({
        "_prev_end": F.max(exp).over(earlier),
        "_next_start": F.lead(eff).over(ordered),
    }).where((F.col("_prev_end") > eff) | (F.col("_next_start") < exp)).select(
        sk.alias("id"), F.lit("overlap").alias("violation"))

    bad_range = stored.where(exp <= eff).select(sk.alias("id"), F.lit("bad_range").alias("violation"))
    flag = stored.where(((cur == F.lit(True)) & (exp != open_end)) | ((cur == F.lit(False)) & (exp == open_end))).select(
        sk.alias("id"), F.lit("flag").alias("violation"))
    return multiple.unionByName(overlap).unionByName(bad_range).unionByName(flag)
