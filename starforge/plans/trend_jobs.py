"""Reports that follow hospitals and wages over the years: restated figures, losses, openings
and closures, wage levels, and one flat table for dashboards.

Windows here run over one provider's years or one job's drops, a handful of rows each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.compare import changed_columns
from starforge.operators.clean import keep_first
from starforge.plans import batches
from starforge.plans import sql_parts as _sql
from starforge.plans.model import MONEY_COLUMNS
from starforge.plans.report_jobs import (
    RESOLVED_CTES,
    hourly_medians_by_state,
    resolved_cost_reports,
    resolved_reports,
)
from starforge.session import new_run_folder
from starforge.sources.feeds import read_cost_lines, read_wage_lines

JOB_KEY = ["naics", "occ_title", "area_title", "prim_state"]
PLACE = ["state_code", "county", "city"]


def profit() -> Column:
    return F.col("total_revenue") - F.col("total_costs")


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that a later drop sent again, compared with the latest earlier drop that had
    them: which amounts differ, and the change of total costs and profit."""
    clean = batches.clean_cost_lines(read_cost_lines(spark, data_dir), per_year=True)
    keyed = batches.with_provider_and_date(clean).where(
        F.col("Provider_CCN").isNotNull() & F.col("begin_date").isNotNull()).withColumn("profit", profit())
    sent = keyed.groupBy("Provider_CCN", "begin_date", "file_year").agg(
        F.max_by(F.struct(*MONEY_COLUMNS, "profit"), "record_no").alias("now"))
    drops = Window.partitionBy("Provider_CCN", "begin_date").orderBy("file_year")
    again = sent.withColumns({"before": F.lag("now").over(drops), "previous_file_year": F.lag("file_year").over(drops)})
    return again.where(F.col("previous_file_year").isNotNull()).select(
        "Provider_CCN", "begin_date", F.col("file_year").cast("int"), F.col("previous_file_year").cast("int"),
        changed_columns([(m, F.col(f"now.{m}"), F.col(f"before.{m}")) for m in MONEY_COLUMNS]).alias("restated"),
        (F.col("now.total_costs") - F.col("before.total_costs")).alias("total_costs_change"),
        (F.col("now.profit") - F.col("before.profit")).alias("profit_change"))


def consecutive_loss_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of two or more fiscal years on end in which a provider lost money.

    A year without a report or without any known profit ends a run. ``ongoing`` tells that
    the run reaches the provider's latest reported year."""
    yearly = resolved_cost_reports(spark, data_dir).groupBy(
        "Provider_CCN", F.year("begin_date").alias("fiscal_year")).agg(F.sum(profit()).alias("profit"))
    provider = Window.partitionBy("Provider_CCN")
    losses = yearly.withColumn("latest", F.max("fiscal_year").over(provider)).where("profit < 0")
    # Within a run the year and the row number grow together, so their difference names the run.
    runs = losses.withColumn("run", F.col("fiscal_year") - F.row_number().over(provider.orderBy("fiscal_year")))
    return runs.groupBy("Provider_CCN", "latest", "run").agg(
        F.min("fiscal_year").alias("first_year"), F.max("fiscal_year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("years"), F.sum("profit").alias("total_profit"),
    ).where("years >= 2").select("Provider_CCN", "first_year", "last_year", "years", "total_profit",
                                 (F.col("last_year") == F.col("latest")).alias("ongoing"))


def hospital_openings_and_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and fiscal year: providers active, first seen and last seen.

    A provider counts in the state of its latest report and in every year from its first to
    its last report. The first year of all can tell no openings, the last no closures."""
    spans = resolved_cost_reports(spark, data_dir).groupBy("Provider_CCN").agg(
        F.min(F.year("begin_date")).alias("first"), F.max(F.year("begin_date")).alias("last"),
        F.max_by("state_code", "begin_date").alias("state_code"))
    counts = spans.select("*", F.explode(F.sequence("first", "last")).alias("fiscal_year")).groupBy(
        "state_code", "fiscal_year").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("first") == F.col("fiscal_year")).alias("opened"),
        F.count_if(F.col("last") == F.col("fiscal_year")).alias("closed"))
    ends = spans.agg(F.min("first").alias("from"), F.max("last").alias("to"))
    return counts.crossJoin(F.broadcast(ends)).select(
        "state_code", "fiscal_year", "active",
        F.when(F.col("fiscal_year") != F.col("from"), F.col("opened")).alias("opened"),
        F.when(F.col("fiscal_year") != F.col("to"), F.col("closed")).alias("closed"))


def constant_mix_wage_index(spark: SparkSession, data_dir: str, first: int = 2019, last: int = 2023) -> DataFrame:
    """Each state's wage level with ``first`` as 100, weighted by the year before's employment.

    Only jobs with a wage in two successive drops count, so a shift towards better paid jobs
    is no raise. From a year without such jobs on, the index is null."""
    lines = batches.wage_lines_before_fill(read_wage_lines(spark, data_dir)).dropna(subset=JOB_KEY)
    jobs = keep_first(lines, ["file_year", *JOB_KEY], "record_no", ["tot_emp", "a_median"])
    drops = Window.partitionBy(*JOB_KEY).orderBy("file_year")
    pairs = jobs.withColumns({"year_before": F.lag("file_year").over(drops), "old": F.lag("a_median").over(drops),
                              "weight": F.lag("tot_emp").over(drops)})
    matched = ((F.col("year_before") == F.col("file_year") - 1) & F.col("a_median").isNotNull()
               & F.col("old").isNotNull() & F.col("weight").isNotNull())
    yearly = pairs.groupBy("prim_state", "file_year").agg(
        F.count_if(matched).alias("matched_jobs"),
        F.sum(F.when(matched, F.col("weight") * F.col("a_median"))).alias("now"),
        F.sum(F.when(matched, F.col("weight") * F.col("old"))).alias("before"))
    growth = F.when(F.col("before") != 0, F.col("now") / F.col("before"))
    states = yearly.groupBy("prim_state").agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("file_year").cast("int"), F.struct("matched_jobs", growth.alias("growth"))))).alias("by_year"))
    of_year = lambda year: F.try_element_at("by_year", year)
    index = F.aggregate(F.filter(F.sequence(F.lit(first), F.col("year")), lambda y: y > first), F.lit(100.0),
                        lambda level, y: level * of_year(y)["growth"])
    return states.withColumn("year", F.explode(F.sequence(F.lit(first), F.lit(last)))).select(
        "prim_state", "year",
        F.when(F.col("year") == first, F.lit(0)).otherwise(
            F.coalesce(of_year(F.col("year"))["matched_jobs"], F.lit(0))).cast("long").alias("matched_jobs"),
        index.alias("wage_index"))


def dashboard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per resolved report, with the hospital's and the place's current attributes.

    The current version of a type 2 dimension is what the latest drop with the key says in
    its first line, so one aggregation per dimension gives it without replaying the merges."""
    clean = batches.clean_cost_lines(read_cost_lines(spark, data_dir), per_year=True)
    latest = F.struct(F.col("file_year"), -F.col("record_no"))
    names = clean.groupBy(F.col("provider_ccn").cast("int").alias("Provider_CCN")).agg(
        F.max_by("hospital_name", latest).alias("Hospital_Name"))
    places = clean.groupBy(*PLACE).agg(F.max_by("rural_versus_urban", latest).alias("RuralVsUrban"))
    wages = hourly_medians_by_state(spark, data_dir).select(
        F.col("prim_state").alias("state_code"), F.col("file_year").cast("int").alias("fiscal_year"), "mean_hourly_median")
    reports = resolved_reports(clean).withColumn("fiscal_year", F.year("begin_date")).drop("hospital_name")
    wide = reports.join(names, "Provider_CCN", "left").join(places, PLACE, "left").join(
        wages, ["state_code", "fiscal_year"], "left")
    return wide.select(
        "Provider_CCN", "begin_date", "fiscal_year", "Hospital_Name", F.col("state_code").alias("State_Code"),
        F.col("county").alias("County"), F.col("city").alias("City"), "RuralVsUrban", "total_costs", "total_revenue",
        profit().alias("profit"), "profit_margin", "cost_to_revenue_ratio", "mean_hourly_median")


def dashboard_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat report table for dashboards, written to a new folder and read from there."""
    rows = dashboard_rows(spark, data_dir)
    path = new_run_folder(spark, "dashboard-reports")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def wage_elasticity(reports: DataFrame) -> DataFrame:
    """By how many percent hospital costs rise when the state's wages rise by one percent.

    Each provider is compared with its own mean over the years, so lasting differences
    between hospitals don't count. One row per rural or urban group."""
    provider = Window.partitionBy("Provider_CCN")
    seen = reports.where("total_costs > 0 and mean_hourly_median > 0").select(
        "Provider_CCN", F.log("total_costs").alias("y"), F.log("mean_hourly_median").alias("x"),
        F.max_by("RuralVsUrban", "begin_date").over(provider).alias("RuralVsUrban"),
        F.count(F.lit(1)).over(provider).alias("n"))
    moves = seen.where("n > 1").select("Provider_CCN", "RuralVsUrban", "n", (F.col("x") - F.avg("x").over(provider)).alias("u"),
                                       (F.col("y") - F.avg("y").over(provider)).alias("v"))
    group = moves.groupBy("RuralVsUrban").agg(
        F.sum(1 / F.col("n")).alias("hospitals"), F.count(F.lit(1)).alias("reports"),
        F.sum(F.col("u") * F.col("u")).alias("uu"), F.sum(F.col("u") * F.col("v")).alias("uv"))
    slopes = group.select(F.col("RuralVsUrban").alias("group"), F.round("hospitals").cast("long").alias("hospitals"), "reports", "uu",
                          F.when(F.col("uu") != 0, F.col("uv") / F.col("uu")).alias("elasticity"))
    left = F.col("v") - F.col("elasticity") * F.col("u")
    spare = F.col("reports") - F.col("hospitals") - 1
    return moves.join(slopes, F.col("RuralVsUrban").eqNullSafe(F.col("group"))).groupBy(
        "RuralVsUrban", "hospitals", "reports", "uu", "elasticity").agg(F.sum(left * left).alias("rest")).select(
        "RuralVsUrban", "hospitals", "reports", "elasticity",
        F.when((spare > 0) & (F.col("uu") != 0), F.sqrt(F.col("rest") / spare / F.col("uu"))).alias("standard_error"))


def cost_wage_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly hospital costs move with the state's wages, for rural and urban hospitals."""
    return wage_elasticity(dashboard_report_table(spark, data_dir))


# ---- reference SQL (DuckDB) ----------------------------------------------------------------

REPORT_RESTATEMENTS_SQL = f"""
WITH {RESOLVED_CTES},
sent AS (SELECT *, total_revenue - total_costs AS profit FROM keyed WHERE begin_date IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY ccn, begin_date, file_year ORDER BY record_no DESC) = 1)
SELECT a.ccn AS Provider_CCN, a.begin_date, CAST(a.file_year AS INTEGER) AS file_year,
       CAST(b.file_year AS INTEGER) AS previous_file_year,
       list_filter([{", ".join(f"CASE WHEN a.{m} IS DISTINCT FROM b.{m} THEN '{m}' END" for m in MONEY_COLUMNS)}],
                   lambda x: x IS NOT NULL) AS restated,
       a.total_costs - b.total_costs AS total_costs_change, a.profit - b.profit AS profit_change
FROM sent a JOIN sent b ON a.ccn = b.ccn AND a.begin_date = b.begin_date AND b.file_year < a.file_year
QUALIFY row_number() OVER (PARTITION BY a.ccn, a.begin_date, a.file_year ORDER BY b.file_year DESC) = 1"""

CONSECUTIVE_LOSS_YEARS_SQL = f"""
WITH {RESOLVED_CTES},
yearly AS (SELECT ccn, CAST(year(begin_date) AS INTEGER) AS fy, sum(total_revenue - total_costs) AS profit
           FROM resolved GROUP BY 1, 2),
loss AS (SELECT * FROM yearly WHERE profit < 0),
starts AS (SELECT * FROM loss a WHERE NOT EXISTS (SELECT 1 FROM loss b WHERE b.ccn = a.ccn AND b.fy = a.fy - 1)),
runs AS (SELECT s.ccn, s.fy AS first_year,
           (SELECT min(e.fy) FROM loss e WHERE e.ccn = s.ccn AND e.fy >= s.fy
              AND NOT EXISTS (SELECT 1 FROM loss n WHERE n.ccn = e.ccn AND n.fy = e.fy + 1)) AS last_year FROM starts s)
SELECT r.ccn AS Provider_CCN, first_year, last_year, last_year - first_year + 1 AS years,
       (SELECT sum(profit) FROM loss l WHERE l.ccn = r.ccn AND l.fy BETWEEN first_year AND last_year) AS total_profit,
       last_year = (SELECT max(fy) FROM yearly y WHERE y.ccn = r.ccn) AS ongoing
FROM runs r WHERE last_year > first_year"""

HOSPITAL_OPENINGS_AND_CLOSURES_SQL = f"""
WITH {RESOLVED_CTES},
span AS (SELECT ccn, min(year(begin_date)) AS a, max(year(begin_date)) AS b, arg_max(state_code, begin_date) AS state_code
         FROM resolved GROUP BY 1),
years AS (SELECT unnest(generate_series((SELECT min(a) FROM span), (SELECT max(b) FROM span))) AS fy)
SELECT state_code, CAST(fy AS INTEGER) AS fiscal_year, count(*) AS active,
       CASE WHEN fy > (SELECT min(a) FROM span) THEN count(*) FILTER (WHERE a = fy) END AS opened,
       CASE WHEN fy < (SELECT max(b) FROM span) THEN count(*) FILTER (WHERE b = fy) END AS closed
FROM span JOIN years ON fy BETWEEN a AND b GROUP BY state_code, fy"""

CONSTANT_MIX_WAGE_INDEX_SQL = f"""
WITH RECURSIVE {_sql.wage_clean_ctes('true')},
job AS (SELECT * FROM wage_numbers WHERE {' AND '.join(f'{c} IS NOT NULL' for c in JOB_KEY)}
        QUALIFY row_number() OVER (PARTITION BY file_year, {', '.join(JOB_KEY)} ORDER BY record_no) = 1),
growth AS (SELECT b.prim_state, b.file_year AS year, count(*) AS matched_jobs,
             CASE WHEN sum(a.tot_emp * a.a_median) <> 0
                  THEN sum(a.tot_emp * b.a_median) / sum(a.tot_emp * a.a_median) END AS growth
           FROM job a JOIN job b ON b.file_year = a.file_year + 1 AND {' AND '.join(f'a.{c} = b.{c}' for c in JOB_KEY)}
           WHERE a.a_median IS NOT NULL AND b.a_median IS NOT NULL AND a.tot_emp IS NOT NULL GROUP BY 1, 2),
levels AS (SELECT DISTINCT prim_state, 2019 AS year, CAST(0 AS BIGINT) AS matched_jobs, CAST(100 AS DOUBLE) AS wage_index FROM job
           UNION ALL
           SELECT l.prim_state, l.year + 1, coalesce(g.matched_jobs, 0), l.wage_index * g.growth
           FROM levels l LEFT JOIN growth g ON g.prim_state = l.prim_state AND g.year = l.year + 1 WHERE l.year < 2023)
SELECT * FROM levels"""

_DASHBOARD = f"""{RESOLVED_CTES}, {_sql.wage_clean_ctes('true')},
name AS (SELECT ccn, hospital_name FROM keyed
         QUALIFY row_number() OVER (PARTITION BY ccn ORDER BY file_year DESC, record_no) = 1),
place AS (SELECT state_code, county, city, rural_versus_urban FROM keyed
          QUALIFY row_number() OVER (PARTITION BY state_code, county, city ORDER BY file_year DESC, record_no) = 1),
wage AS (SELECT prim_state, file_year, avg(h_median) AS mean_hourly_median FROM wage_clean GROUP BY 1, 2),
dashboard AS (SELECT r.ccn AS Provider_CCN, begin_date, CAST(year(begin_date) AS INTEGER) AS fiscal_year,
    n.hospital_name AS Hospital_Name, r.state_code AS State_Code, r.county AS County, r.city AS City,
    p.rural_versus_urban AS RuralVsUrban, total_costs, total_revenue, total_revenue - total_costs AS profit,
    profit_margin, cost_to_revenue_ratio, mean_hourly_median
  FROM resolved r JOIN name n USING (ccn)
  JOIN place p ON p.state_code = r.state_code AND p.county = r.county AND p.city = r.city
  LEFT JOIN wage w ON w.prim_state = r.state_code AND w.file_year = year(begin_date))"""

DASHBOARD_REPORT_TABLE_SQL = f"""
WITH {_DASHBOARD}
SELECT * FROM dashboard"""

COST_WAGE_ELASTICITY_SQL = f"""
WITH {_DASHBOARD},
seen AS (SELECT *, ln(total_costs) AS y, ln(mean_hourly_median) AS x FROM dashboard
         WHERE total_costs > 0 AND mean_hourly_median > 0),
mean AS (SELECT Provider_CCN, avg(x) AS mx, avg(y) AS my, arg_max(RuralVsUrban, begin_date) AS g
         FROM seen GROUP BY 1 HAVING count(*) > 1),
moves AS (SELECT g, s.Provider_CCN AS p, x - mx AS u, y - my AS v FROM seen s JOIN mean m ON m.Provider_CCN = s.Provider_CCN),
slope AS (SELECT g, count(DISTINCT p) AS h, count(*) AS n, sum(u * u) AS uu, sum(u * v) / nullif(sum(u * u), 0) AS e
          FROM moves GROUP BY 1)
SELECT m.g AS RuralVsUrban, h AS hospitals, n AS reports, e AS elasticity,
       CASE WHEN n - h - 1 > 0 THEN sqrt(sum((v - e * u) ** 2) / (n - h - 1) / nullif(uu, 0)) END AS standard_error
FROM moves m JOIN slope s ON s.g = m.g GROUP BY m.g, h, n, e, uu"""
