"""Jobs that load the warehouse end to end and check what it holds.

Each job builds its own warehouse in a new folder under the session's shared folder
(``spark.checkpoint.dir``), so jobs never see each other's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.joins import same_multiset
from starforge.plans import batches, facts
from starforge.plans.model import (
    COST_MEASURES,
    DIMENSION_TABLES,
    FACT_TABLES,
    FINANCIAL_MEASURES,
    STAGING_TABLES,
    WAGE_MEASURES,
    WAREHOUSE_TABLES,
)
from starforge.plans.publish import publish, published_table
from starforge.plans.warehouse_load import (
    build_fact_tables as rebuild_facts,
    in_parallel,
    load_batch,
    load_staging,
    run_yearly_load,
    table_counts,
)
from starforge.session import new_run_folder
from starforge.sources.feeds import read_cost_lines, read_table, read_wage_lines
from starforge.sources.jdbc import read_jdbc, write_jdbc
from starforge.sources.warehouse import Warehouse

ALL_YEARS = (2019, 2020, 2021, 2022, 2023)


class LoadStopped(RuntimeError):
    """Raised by a step hook to stop a yearly load at a chosen point."""


def loaded_warehouse(spark: SparkSession, data_dir: str, years=(2019,), purpose: str = "warehouse",
                     partitioned: dict[str, str] | None = None, tables: list[str] | None = None) -> Warehouse:
    """A new warehouse with the drops of ``years`` applied in order; with ``tables``, only these
    and what they are built from."""
    wh = Warehouse(spark, new_run_folder(spark, purpose), partitioned=partitioned)
    run_yearly_load(wh, read_cost_lines(spark, data_dir), read_wage_lines(spark, data_dir), years, tables=tables)
    return wh


def warehouse_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2019 drops loaded into an empty warehouse; rows of each of the ten tables."""
    return table_counts(loaded_warehouse(spark, data_dir, (2019,), "initial"))


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """2019 loaded, then 2020 to 2023 applied in order; rows of each table at the end."""
    return table_counts(loaded_warehouse(spark, data_dir, ALL_YEARS, "incremental"))


def same_tables(left: dict[str, DataFrame], right: dict[str, DataFrame]) -> dict[str, bool]:
    """Per table name, whether both tables hold the same rows; all tables are compared at once."""
    return in_parallel({name: lambda name=name: same_multiset(left[name], right[name]).first()["same"] for name in left})


def warehouse_reload_batch_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a full load, apply the last drop again and compare every table before/after."""
    wh = loaded_warehouse(spark, data_dir, ALL_YEARS, "reload")
    before = {name: wh.table(name) for name in WAREHOUSE_TABLES}  # pinned to current versions
    last = ALL_YEARS[-1]
    load_batch(wh, read_cost_lines(spark, data_dir, last), read_wage_lines(spark, data_dir, last), last)
    same = same_tables(before, {name: wh.table(name) for name in WAREHOUSE_TABLES})
    out = [(name, before[name].count(), wh.rows(name), not same[name]) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(out, "table string, rows_before bigint, rows_after bigint, changed boolean")


def warehouse_resume_after_stop(spark: SparkSession, data_dir: str, stop_year: int = 2022) -> DataFrame:
    """Stop a full load after ``stop_year``'s dimensions, restart it, and compare every
    table with an uninterrupted load.

    A load has many short jobs that leave cores idle, so the two loads run side by side.
    """
    def stop(step: str, year: int) -> None:
        if step == "dimensions" and year == stop_year:
            raise LoadStopped(f"stopped after the dimensions of {year}")

    def resumed() -> Warehouse:
        wh = Warehouse(spark, new_run_folder(spark, "resumed"))
        cost, wage = read_cost_lines(spark, data_dir), read_wage_lines(spark, data_dir)
        try:
            run_yearly_load(wh, cost, wage, ALL_YEARS, on_step=stop)
        except LoadStopped:
            pass
        run_yearly_load(wh, cost, wage, ALL_YEARS)
        return wh

    loads = in_parallel({"resumed": resumed,
                         "uninterrupted": lambda: loaded_warehouse(spark, data_dir, ALL_YEARS, "uninterrupted")})
    wh, reference = loads["resumed"], loads["uninterrupted"]
    same = same_tables(*[{name: w.table(name) for name in WAREHOUSE_TABLES} for w in (wh, reference)])
    out = [(name, wh.rows(name), same[name]) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(out, "table string, rows bigint, matches boolean")


def load_staging_tables(spark: SparkSession, data_dir: str, years=(2020, 2021)) -> DataFrame:
    """Replace the staging tables with each drop of ``years`` in turn; rows at the end."""
    wh = Warehouse(spark, new_run_folder(spark, "staging"))
    wh.ensure_tables(STAGING_TABLES)
    for year in years:
        model = batches.transform_batch(read_cost_lines(spark, data_dir, year), read_wage_lines(spark, data_dir, year))
        try:
            load_staging(wh, model)
        finally:
            model.release()
    return table_counts(wh, STAGING_TABLES)


def build_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the initial load, empty and rebuild the three fact tables; their rows."""
    wh = loaded_warehouse(spark, data_dir, (2019,), "facts")
    rebuild_facts(wh)
    return table_counts(wh, FACT_TABLES)


def fact_financial_coarse(spark: SparkSession, data_dir: str) -> DataFrame:
    """FinancialMeasurement as written by the initial load (coarse keying)."""
    return loaded_warehouse(spark, data_dir, (2019,), "fact-fin", tables=["FinancialMeasurement"]).table("FinancialMeasurement")


def fact_demographic_coarse(spark: SparkSession, data_dir: str) -> DataFrame:
    """DemographicMeasurement as written by the initial load (coarse keying)."""
    return loaded_warehouse(spark, data_dir, (2019,), "fact-dem", tables=["DemographicMeasurement"]).table("DemographicMeasurement")


def fact_health_care_cost_coarse(spark: SparkSession, data_dir: str) -> DataFrame:
    """HealthCareCost as written by the initial load (coarse keying)."""
    return loaded_warehouse(spark, data_dir, (2019,), "fact-cost", tables=["HealthCareCost"]).table("HealthCareCost")


EXACT_FACTS = {
    "FinancialMeasurement": (facts.fact_financial_exact, ("FinancialMeasurementStaging", "HospitalInfo", "GeographicInfo", "DateDimension")),
    "DemographicMeasurement": (facts.fact_demographic_exact, ("DemographicMeasurementStaging", "OccupationalInfo", "DateDimension")),
    "HealthCareCost": (facts.fact_health_care_cost_exact, ("HealthCareCostStaging", "HospitalInfo", "GeographicInfo", "DateDimension")),
}


def exact_fact(wh: Warehouse, name: str) -> DataFrame:
    """A fact keyed exactly, from the stored staging table and dimensions."""
    build, inputs = EXACT_FACTS[name]
    return build(*[wh.table(table) for table in inputs])


def exact_facts(wh: Warehouse) -> dict[str, DataFrame]:
    """The three facts keyed exactly."""
    return {name: exact_fact(wh, name) for name in EXACT_FACTS}


def _exact_after_initial_load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return exact_fact(loaded_warehouse(spark, data_dir, (2019,), "exact-fact", tables=list(EXACT_FACTS[name][1])), name)


def fact_financial_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One financial fact per staging row of the initial load, -1 where unmatched."""
    return _exact_after_initial_load(spark, data_dir, "FinancialMeasurement")


def fact_demographic_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wage fact per staging row of the initial load, -1 where unmatched."""
    return _exact_after_initial_load(spark, data_dir, "DemographicMeasurement")


def fact_health_care_cost_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cost fact per staging row of the initial load, -1 where unmatched."""
    return _exact_after_initial_load(spark, data_dir, "HealthCareCost")


FOREIGN_KEYS = {
    "FinancialMeasurement": [("HospitalID", "HospitalInfo"), ("GeographicID", "GeographicInfo"),
                             ("Date_Key", "DateDimension")],
    "DemographicMeasurement": [("DemographicID", "OccupationalInfo"), ("DateID", "DateDimension")],
    "HealthCareCost": [("HospitalID", "HospitalInfo"), ("GeographicID", "GeographicInfo"),
                       ("DateID", "DateDimension")],
}

DIMENSION_KEY = {"HospitalInfo": "HospitalID", "GeographicInfo": "GeographicID",
                 "DateDimension": "DateID", "OccupationalInfo": "DemographicID"}


def fact_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact fact and foreign key: rows, rows at -1, and keys resolving to nothing."""
    wh = loaded_warehouse(spark, data_dir, (2019,), "fk-check", tables=DIMENSION_TABLES + STAGING_TABLES)
    out = None
    for fact, df in exact_facts(wh).items():
        for column, dim in FOREIGN_KEYS[fact]:
            keys = wh.table(dim).select(F.col(DIMENSION_KEY[dim]).alias("_k"), F.lit(True).alias("_found")).distinct()
            checked = df.join(keys, df[column] == keys["_k"], "left").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(column) == -1).alias("minus_one"),
                F.count_if((F.col(column) != -1) & F.col("_found").isNull()).alias("unresolved"))
            row = checked.select(F.lit(fact).alias("fact"), F.lit(column).alias("key_column"),
                                 "rows", "minus_one", "unresolved")
            out = row if out is None else out.unionByName(row)
    return out


def any_order_sum(measure: str) -> Column:
    """A sum that does not depend on the order of the rows, as one of floating-point numbers does."""
    return F.sum(F.col(measure).cast("decimal(38,10)")).cast("double").alias(measure)


def exact_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact fact and measure: staging and fact row counts and totals."""
    wh = loaded_warehouse(spark, data_dir, (2019,), "reconcile", tables=DIMENSION_TABLES + STAGING_TABLES)
    staging_of = {"FinancialMeasurement": ("FinancialMeasurementStaging", FINANCIAL_MEASURES),
                  "DemographicMeasurement": ("DemographicMeasurementStaging", list(WAGE_MEASURES)),
                  "HealthCareCost": ("HealthCareCostStaging", list(COST_MEASURES))}
    out = None
    for fact, df in exact_facts(wh).items():
        staging_name, measures = staging_of[fact]
        staging = wh.table(staging_name)
        s = staging.agg(F.count(F.lit(1)).alias("staging_rows"), *map(any_order_sum, measures))
        f = df.agg(F.count(F.lit(1)).alias("fact_rows"), *map(any_order_sum, measures))
        both = s.select("staging_rows", F.struct(*measures).alias("s")).crossJoin(
            f.select("fact_rows", F.struct(*measures).alias("f")))
        rows = both.select(F.explode(F.array(*[F.struct(
            F.lit(fact).alias("fact"), F.lit(m).alias("measure"),
            F.col("staging_rows").alias("staging_rows"), F.col("fact_rows").alias("fact_rows"),
            F.col(f"s.{m}").alias("staging_total"), F.col(f"f.{m}").alias("fact_total"))
            for m in measures])).alias("r")).select("r.*")
        out = rows if out is None else out.unionByName(rows)
    return out


def truncate_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the initial load, empty HospitalInfo alone, then all ten tables."""
    wh = loaded_warehouse(spark, data_dir, (2019,), "truncate")
    schemas = {name: wh.table(name).schema for name in WAREHOUSE_TABLES}
    wh.truncate("HospitalInfo")
    after_one = {name: wh.table(name).count() for name in WAREHOUSE_TABLES}
    wh.truncate_all()
    out = [(name, after_one[name], wh.table(name).count(), wh.table(name).schema == schemas[name])
           for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(out, "table string, rows_after_one bigint, rows_after_all bigint, same_schema boolean")


def refresh_fact_keep_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full load whose HealthCareCost keeps every batch year as its own partition."""
    wh = loaded_warehouse(spark, data_dir, ALL_YEARS, "history", partitioned={"HealthCareCost": "batch_year"})
    return wh.table("HealthCareCost").groupBy("batch_year").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ID").alias("min_id"), F.max("ID").alias("max_id")
    ).select(F.col("batch_year").cast("int"), "rows", "min_id", "max_id")


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def jdbc_roundtrip(spark: SparkSession, data_dir: str, url: str | None = None,
                   driver: str | None = DERBY_DRIVER) -> DataFrame:
    """Write the three stored dimensions through JDBC, read them back and compare each row.

    Without ``url`` the database is an in-memory one that only this process can reach.
    """
    url = url or f"jdbc:derby:memory:starforge_{uuid.uuid4().hex[:8]};create=true"
    out = None
    for table in ("hospital_info", "geographic_info", "occupational_info"):
        original = read_table(spark, data_dir, table)
        key = original.columns[0]
        write_jdbc(original, url, table.upper(), driver)
        least, most = original.agg(F.min(key), F.max(key)).first()
        ranges = None if least is None or least == most else (least, most)
        back = read_jdbc(spark, url, table.upper(), driver, key, ranges).select(*original.columns)
        back = back.select(*[F.col(c).cast(original.schema[c].dataType) for c in original.columns])
        a, b = original.alias("a"), back.alias("b")
        equal = F.lit(True)
        for c in original.columns:
            equal = equal & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        joined = a.join(b, F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")), "full")
        rows = joined.select(F.lit(table).alias("table"),
                             F.coalesce(F.col(f"a.{key}"), F.col(f"b.{key}")).alias("id"),
                             (equal & F.col(f"a.{key}").isNotNull() & F.col(f"b.{key}").isNotNull()).alias("matches"))
        path = f"{new_run_folder(spark, 'jdbc')}/{table}"
        rows.write.parquet(path)
        rows = spark.read.parquet(path)
        out = rows if out is None else out.unionByName(rows)
    return out


def publish_warehouse_to_database(spark: SparkSession, data_dir: str, url: str | None = None,
                                  driver: str | None = DERBY_DRIVER) -> DataFrame:
    """Publish all ten tables after every yearly load, then compare the database with the warehouse.

    Without ``url`` the database is an in-memory one that only this process can reach.
    """
    url = url or f"jdbc:derby:memory:starforge_{uuid.uuid4().hex[:8]};create=true"
    wh = Warehouse(spark, new_run_folder(spark, "publish"))

    def published(step: str, year: int) -> None:
        if step == "done":
            publish(wh, url, driver)

    run_yearly_load(wh, read_cost_lines(spark, data_dir), read_wage_lines(spark, data_dir), ALL_YEARS, on_step=published)
    out = []
    for name in WAREHOUSE_TABLES:
        back = published_table(wh, url, name, driver)
        out.append((name, back.count(), bool(same_multiset(wh.table(name), back).first()["same"])))
    return spark.createDataFrame(out, "table string, rows bigint, matches boolean")
