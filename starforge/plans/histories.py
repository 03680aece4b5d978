"""Dimension histories and cost facts that stay right when drops come late or are taken back.

Beside each dimension lies what every drop said about each key: one short row per key and
drop. A drop that comes after later ones, or replaces an earlier version of itself, is put
into this log, and the versions of the keys it concerns are derived from the log anew. No
other key is touched and no older feed is read again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import parse_digits
from starforge.operators.scd import scd2_backfill, scd2_merge
from starforge.plans import batches
from starforge.plans.model import GEOGRAPHY, HOSPITAL, OCCUPATION, WAREHOUSE_DDL, DimensionSpec
from starforge.plans.warehouse_load import in_parallel, year_end
from starforge.sources.warehouse import Warehouse

SAID_DDL = {
    HOSPITAL.name: "Provider_CCN int, Hospital_Name string",
    GEOGRAPHY.name: "State_Code string, County string, City string, RuralVsUrban string",
    OCCUPATION.name: "NAICS int, OccupationTitle string, AreaName string, AreaCode string, IndustryGroup string",
}
FACT = "CostFact"
FACT_DDL = ("record_no bigint, Provider_CCN int, State_Code string, County string, City string, "
            "HospitalID bigint, GeographicID bigint, total_costs double")


def said(spec: DimensionSpec) -> str:
    """Name of the table that holds what each drop said about the keys of a dimension."""
    return f"{spec.name}ByDrop"


def open_histories(spark: SparkSession, root: str,
                   specs: Iterable[DimensionSpec] = (HOSPITAL, GEOGRAPHY, OCCUPATION)) -> Warehouse:
    """A warehouse of dimensions, their logs by drop, and cost facts by drop under ``root``."""
    ddl = {FACT: FACT_DDL}
    for spec in specs:
        ddl |= {spec.name: WAREHOUSE_DDL[spec.name], said(spec): SAID_DDL[spec.name]}
    wh = Warehouse(spark, root, ddl=ddl, partitioned={FACT: "file_year"} | {said(spec): "drop_year" for spec in specs})
    wh.ensure_tables()
    return wh


def drop_batches(feed: str, lines: DataFrame) -> dict[DimensionSpec, DataFrame]:
    """The dimension rows of one drop of the feed ``cost`` or ``wage``."""
    if feed == "cost":
        clean = batches.clean_cost_lines(batches.spread(lines))
        return {HOSPITAL: batches.dim_hospital_rows(clean), GEOGRAPHY: batches.dim_geography_rows(clean)}
    return {OCCUPATION: batches.occupation_batch(batches.wage_lines_without_fill(lines))}


def apply_drop(wh: Warehouse, spec: DimensionSpec, year: int, batch: DataFrame) -> None:
    """Bring a dimension to the state that all its drops give in year order.

    ``batch`` is the whole drop of ``year``; if that year was applied before, it replaces it,
    and what only the earlier one caused disappears. Applying a drop again changes nothing.
    """
    batch = wh.kept(f"{spec.name}Batch", batch)  # read several times below; the drop is cleaned once
    log, stored, keys = wh.table(said(spec)), wh.table(spec.name), list(spec.keys)
    newest = log.agg(F.max("drop_year")).first()[0]
    if newest is None or year > newest:
        wh.replace(spec.name, scd2_merge(stored, batch, spec, year_end(year)).dimension)
    else:
        columns = [*keys, *spec.tracked]
        concerned = batch.select(*keys).union(log.where(F.col("drop_year") == year).select(*keys)).distinct()
        others = log.where(F.col("drop_year") != year).join(concerned, keys, "left_semi")
        sightings = others.select(*columns, F.make_date("drop_year", F.lit(12), F.lit(31)).alias(spec.effective)).unionByName(
            batch.select(*columns, F.lit(year_end(year)).cast("date").alias(spec.effective)))
        wh.replace(spec.name, scd2_backfill(stored, sightings, spec, concerned))
    wh.replace_partition(said(spec), batch, year)


def apply_feed_drop(wh: Warehouse, feed: str, year: int, lines: DataFrame) -> None:
    """Apply one drop to every dimension that its feed describes, and log it as finished."""
    work = drop_batches(feed, lines)
    in_parallel({spec.name: lambda spec=spec: apply_drop(wh, spec, year, work[spec]) for spec in work})
    wh.log_step(year, feed)


def valid_at(spec: DimensionSpec, day: Column) -> Column:
    return (F.col(spec.effective) <= day) & (day < F.col(spec.expiration))


def keyed_facts(wh: Warehouse, facts: DataFrame, year: int) -> DataFrame:
    """Facts with the keys of the hospital and place versions valid at the end of ``year``."""
    for spec in (HOSPITAL, GEOGRAPHY):
        versions = wh.table(spec.name).where(valid_at(spec, F.lit(year_end(year)).cast("date"))).select(*spec.keys, spec.surrogate)
        facts = facts.drop(spec.surrogate).join(versions, list(spec.keys), "left")
    return facts


def store_facts(wh: Warehouse, year: int, lines: DataFrame) -> None:
    """Make the drop's cleaned lines the facts of ``year``, in place of any that it had."""
    clean = batches.clean_cost_lines(batches.spread(lines))
    facts = clean.select("record_no", parse_digits(F.col("provider_ccn"), "provider_ccn").alias("Provider_CCN"),
                         F.col("state_code").alias("State_Code"), F.col("county").alias("County"), F.col("city").alias("City"),
                         "total_costs")
    wh.replace_partition(FACT, keyed_facts(wh, facts, year), year)


def rekey_facts(wh: Warehouse) -> list[int]:
    """Point facts at corrected versions; rewrites and returns only the years that need it."""
    rewritten = []
    # One value per yearly drop.
    for year in sorted(row["file_year"] for row in wh.table(FACT).select("file_year").distinct().collect()):
        facts = wh.table(FACT).where(F.col("file_year") == year)
        old = facts.withColumnsRenamed({"HospitalID": "old_hospital", "GeographicID": "old_place"})
        keyed = keyed_facts(wh, old, year)
        same = F.col("HospitalID").eqNullSafe(F.col("old_hospital")) & F.col("GeographicID").eqNullSafe(F.col("old_place"))
        if not keyed.where(~same).isEmpty():
            wh.replace_partition(FACT, keyed, year)
            rewritten.append(year)
    return rewritten


def replace_cost_drop(wh: Warehouse, year: int, lines: DataFrame) -> list[int]:
    """Put the right lines of ``year`` in the place of those loaded before: histories first, then
    the year's facts, then those of other years whose versions changed (returned)."""
    apply_feed_drop(wh, "cost", year, lines)
    store_facts(wh, year, lines)
    return rekey_facts(wh)


def facts_with_versions(wh: Warehouse) -> DataFrame:
    """Each cost fact with the hospital's name and the place's status at the end of its year, and
    since when they had been valid."""
    hospitals = wh.table(HOSPITAL.name).select("HospitalID", "Hospital_Name", F.col("EffectiveDate").alias("hospital_since"))
    places = wh.table(GEOGRAPHY.name).select("GeographicID", "RuralVsUrban", F.col("EffectiveDate").alias("place_since"))
    return wh.table(FACT).join(hospitals, "HospitalID", "left").join(places, "GeographicID", "left").select(
        "record_no", "file_year", "Provider_CCN", "Hospital_Name", "hospital_since", "RuralVsUrban", "place_since", "total_costs")


def all_versions(wh: Warehouse, specs: Iterable[DimensionSpec] = (HOSPITAL, GEOGRAPHY, OCCUPATION)) -> DataFrame:
    """The versions of all dimensions in one table: up to four key columns and the tracked value, as text."""
    out = None
    for spec in specs:
        keys = [F.col(spec.keys[i]).cast("string") if i < len(spec.keys) else F.lit(None).cast("string") for i in range(4)]
        rows = wh.table(spec.name).select(
            F.lit(spec.name).alias("table"), *[key.alias(f"key_{i + 1}") for i, key in enumerate(keys)],
            F.col(spec.effective).alias("effective_date"), F.col(spec.tracked[0]).alias("value"),
            F.col(spec.expiration).alias("expiration_date"), F.col(spec.current).alias("is_current"))
        out = rows if out is None else out.unionByName(rows)
    return out
