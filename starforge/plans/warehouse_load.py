"""Yearly loads of the warehouse: clean and model a drop, merge dimensions, rebuild facts.

Each drop is applied in three steps, in this order, each ending in table writes:
dimensions (types 2, 2, 2 and 1), staging (replaced), facts (rebuilt). Every table write
is a new version folder switched in by the catalog, and each finished step is recorded in
the load log, so a stopped load resumes at its first unfinished drop. Re-applying a drop's
dimensions is harmless: no key differs from its current version the second time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.scd import classify, scd1_merge, scd2_merge
from starforge.plans import facts
from starforge.plans.batches import occupation_batch, transform_batch
from starforge.plans.model import (
    COST_FEED_COLUMNS,
    COST_SOURCE_HEADERS,
    DATES,
    DIMENSION_TABLES,
    FACT_TABLES,
    GEOGRAPHY,
    HOSPITAL,
    OCCUPATION,
    STAGING_TABLES,
    WAGE_FEED_COLUMNS,
    WAREHOUSE_TABLES,
)
from starforge.session import new_run_folder
from starforge.sources.csv import read_csv_drops
from starforge.sources.warehouse import Warehouse
from starforge.sources.xlsx import read_workbooks

StepHook = Callable[[str, int], None]

#: What each fact table is built from. A load that is asked for some tables builds only these
#: and what they need, and never reads a feed that no such table comes from.
FACT_INPUTS = {
    "FinancialMeasurement": ("FinancialMeasurementStaging", "DateDimension", "HospitalInfo", "GeographicInfo"),
    "DemographicMeasurement": ("DemographicMeasurementStaging", "DateDimension", "OccupationalInfo"),
    "HealthCareCost": ("HealthCareCostStaging", "DateDimension", "HospitalInfo", "GeographicInfo"),
}

#: The tables that come from the wage feed alone; all others need the cost feed.
WAGE_TABLES = {"OccupationalInfo", "DemographicMeasurementStaging"}


def with_inputs(tables: Iterable[str] | None) -> list[str]:
    """The named tables and all that they are built from; every table if none is named."""
    if tables is None:
        return list(WAREHOUSE_TABLES)
    wanted = set(tables)
    for name in tables:
        wanted.update(FACT_INPUTS.get(name, ()))
    return [name for name in WAREHOUSE_TABLES if name in wanted]


def year_end(year: int) -> str:
    return f"{year}-12-31"


def in_parallel(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent table builds at once from driver threads (Spark schedules the jobs
    of several threads side by side); the first failure is raised after all finish."""
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    return {name: future.result() for name, future in futures.items()}


def load_dimensions(wh: Warehouse, model, as_of: str, tables: Iterable[str] = WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    """Merge those of one drop's four dimensions that are in ``tables`` into the stored ones and
    write them. A versioned dimension of which no key changed is left as it is.

    Returns the change report of each dimension (batch keys as new, matched or updated).
    """
    wh.ensure_tables([name for name in DIMENSION_TABLES if name in tables])
    batches = {
        HOSPITAL.name: (HOSPITAL, model.hospitals),
        GEOGRAPHY.name: (GEOGRAPHY, model.places),
        OCCUPATION.name: (OCCUPATION, occupation_batch(model.clean_wage)),
    }

    def versioned(name, spec, batch):
        def run():
            stored = wh.table(name)
            report = wh.kept(f"{name}Changes", classify(stored, batch, spec))
            if not report.where("change_type != 'matched'").isEmpty():
                wh.replace(name, scd2_merge(stored, batch, spec, as_of, report=report).dimension)
            return report
        return run

    def dates():
        merged, report = scd1_merge(wh.table(DATES.name), model.dates, DATES)
        wh.replace(DATES.name, merged)
        return report

    tasks = {name: versioned(name, spec, batch) for name, (spec, batch) in batches.items()}
    tasks[DATES.name] = dates
    return in_parallel({name: task for name, task in tasks.items() if name in tables})


def load_staging(wh: Warehouse, model, tables: Iterable[str] = WAREHOUSE_TABLES) -> None:
    """Replace those of the three staging tables that are in ``tables`` with the drop's rows."""
    rows = {"FinancialMeasurementStaging": model.stage_financial, "DemographicMeasurementStaging": model.stage_demographic,
            "HealthCareCostStaging": model.stage_health_care_cost}
    in_parallel({name: lambda name=name: wh.replace(name, rows[name]) for name in rows if name in tables})


def coarse_fact_plans(wh: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the three coarse facts from the stored staging tables and dimensions."""
    return {
        "FinancialMeasurement": lambda: facts.fact_financial_coarse(
            wh.table("FinancialMeasurementStaging"), wh.table("DateDimension"), wh.table("HospitalInfo"),
            wh.table("GeographicInfo")),
        "DemographicMeasurement": lambda: facts.fact_demographic_coarse(
            wh.table("DemographicMeasurementStaging"), wh.table("OccupationalInfo"), wh.table("DateDimension")),
        "HealthCareCost": lambda: facts.fact_health_care_cost_coarse(
            wh.table("HealthCareCostStaging"), wh.table("HospitalInfo"), wh.table("GeographicInfo"),
            wh.table("DateDimension")),
    }


def coarse_facts(wh: Warehouse) -> dict[str, DataFrame]:
    """The three coarse facts from the stored staging tables and dimensions."""
    return {name: plan() for name, plan in coarse_fact_plans(wh).items()}


def build_fact_tables(wh: Warehouse, batch_year: int | None = None, tables: Iterable[str] = WAREHOUSE_TABLES) -> None:
    """Empty and rebuild the fact tables in ``tables`` (each a new version, switched in).

    A fact table the warehouse partitions by batch year keeps history instead: only the
    batch's partition is replaced, and its IDs continue above the largest ID of the other
    partitions (a one-row aggregate, added as a broadcast constant).
    """
    wh.ensure_tables([name for name in FACT_TABLES if name in tables])

    def build(name, plan):
        def run():
            df = plan()
            if name in wh.partitioned and batch_year is not None:
                part = wh.partitioned[name]
                others = wh.table(name).where(F.col(part) != batch_year).agg(
                    F.coalesce(F.max("ID"), F.lit(0)).alias("_offset"))
                shifted = df.crossJoin(F.broadcast(others)).withColumn(
                    "ID", F.col("ID") + F.col("_offset")).drop("_offset")
                wh.replace_partition(name, shifted, batch_year)
            else:
                wh.replace(name, df)
        return run

    in_parallel({name: build(name, plan) for name, plan in coarse_fact_plans(wh).items() if name in tables})


def step_name(step: str, tables: Iterable[str] | None) -> str:
    """How the log names a step; one that built only some tables does not count for the others."""
    return step if tables is None else f"{step} of {' '.join(with_inputs(tables))}"


def load_batch(wh: Warehouse, cost_lines: DataFrame, wage_lines: DataFrame, year: int,
               as_of: str | None = None, on_step: StepHook | None = None,
               tables: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Apply one drop: dimensions, then staging, then facts; log each finished step.

    With ``tables`` only these and their inputs are built.
    """
    as_of = as_of or year_end(year)
    needed = with_inputs(tables)
    wh.ensure_tables(needed)
    if WAGE_TABLES.isdisjoint(needed):
        wage_lines = wage_lines.limit(0)  # cleaning it would compute its medians
    if WAGE_TABLES.issuperset(needed):
        cost_lines = cost_lines.limit(0)
    model = transform_batch(cost_lines, wage_lines)
    try:
        reports = load_dimensions(wh, model, as_of, needed)
        wh.log_step(year, step_name("dimensions", tables))
        if on_step:
            on_step("dimensions", year)
        load_staging(wh, model, needed)
        wh.log_step(year, step_name("staging", tables))
        if on_step:
            on_step("staging", year)
        build_fact_tables(wh, year, needed)
        wh.log_step(year, step_name("done", tables))
        if on_step:
            on_step("done", year)
    finally:
        model.release()
    return reports


def run_yearly_load(wh: Warehouse, cost_feed: DataFrame, wage_feed: DataFrame,
                    years: Iterable[int], on_step: StepHook | None = None,
                    tables: Iterable[str] | None = None) -> list[int]:
    """Apply the drops of ``years`` in order, skipping those the load log marks done.

    With ``tables`` only these and their inputs are built.

    Returns the years applied by this call. A load stopped midway resumes at the first
    unfinished year, re-applying that year's dimensions (which changes nothing).
    """
    done = wh.finished_batches(step_name("done", tables))
    applied = []
    for year in sorted(years):
        if year in done:
            continue
        load_batch(wh, cost_feed.where(F.col("file_year") == year),
                   wage_feed.where(F.col("file_year") == year), year, on_step=on_step, tables=tables)
        applied.append(year)
    return applied


def land_files(spark: SparkSession, cost_files: str, wage_files: str,
               year_pattern: str = r"(\d{4})[^/]*$") -> tuple[DataFrame, DataFrame]:
    """Read cost-report CSV files and wage workbooks once and store them as feed tables.

    Columns are found by header name; a file that lacks one is an error. ``record_no`` is a
    line's position in its file. ``year_pattern`` finds the drop's year in a file's path.
    """
    folder = new_run_folder(spark, "landed-files")

    def land(name: str, read: Callable[[], DataFrame]) -> DataFrame:
        lines = read().withColumnRenamed("ord", "record_no")
        lines.write.partitionBy("file_year").parquet(f"{folder}/{name}.parquet")
        return spark.read.schema(lines.schema).parquet(f"{folder}/{name}.parquet")

    landed = in_parallel({
        "cost": lambda: land("cost_reports", lambda: read_csv_drops(
            spark, cost_files, dict(zip(COST_SOURCE_HEADERS, COST_FEED_COLUMNS)), year_pattern, multi_line=True)),
        "wage": lambda: land("wage_estimates", lambda: read_workbooks(
            spark, wage_files, {c.upper(): c for c in WAGE_FEED_COLUMNS}, year_pattern)),
    })
    return landed["cost"], landed["wage"]


def load_files(wh: Warehouse, cost_files: str, wage_files: str, year_pattern: str = r"(\d{4})[^/]*$") -> list[int]:
    """Load every yearly pair of a CSV file and a workbook into the warehouse, in year order."""
    cost, wage = land_files(wh.spark, cost_files, wage_files, year_pattern)
    years = cost.select("file_year").union(wage.select("file_year")).distinct().collect()
    return run_yearly_load(wh, cost, wage, [row["file_year"] for row in years])


def table_totals(wh: Warehouse) -> DataFrame:
    """One row per table: ``table``, ``rows`` and ``total``, the sum over its double columns
    (null without any)."""
    totals = None
    for name in WAREHOUSE_TABLES:
        table = wh.table(name)
        sums = [F.sum(c) for c, kind in table.dtypes if kind == "double"]
        known = F.array_compact(F.array(*sums)) if sums else None
        total = F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, b: a + b)) if sums else F.lit(None).cast("double")
        row = table.agg(F.count(F.lit(1)).alias("rows"), total.alias("total")).select(F.lit(name).alias("table"), "rows", "total")
        totals = row if totals is None else totals.unionByName(row)
    return totals


def table_counts(wh: Warehouse, names: list[str] | None = None) -> DataFrame:
    """One row per table: ``table`` and ``rows``, its row count."""
    counts = None
    for name in names or WAREHOUSE_TABLES:
        row = wh.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


__all__ = ["STAGING_TABLES", "build_fact_tables", "coarse_fact_plans", "coarse_facts", "in_parallel",
           "land_files", "load_batch", "load_dimensions", "load_files",
           "load_staging", "run_yearly_load", "table_counts", "table_totals", "with_inputs", "year_end"]
