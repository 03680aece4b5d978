"""Analytical reports across all drops: resolved reports, trends, rankings and history.

Drops are cleaned each on its own (repeats and medians never cross years) and then
combined. Late and amended reports are resolved first: per provider and fiscal-year begin
date, the report from the latest drop wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.clean import impute_medians
from starforge.operators.quantiles import exact_medians, exact_quantiles
from starforge.plans import batches
from starforge.plans import sql_parts as _sql
from starforge.plans.dimension_jobs import scd2_hospital_history
from starforge.plans.model import HOSPITAL
from starforge.sources.feeds import read_cost_lines, read_wage_lines


def resolved_reports(clean_all_years: DataFrame) -> DataFrame:
    """One cleaned report per (Provider_CCN, begin_date): the latest drop, then the latest line.

    ``reports`` counts the cleaned lines of the key over all drops. Lines whose begin date
    does not parse are left out. One partial aggregation; no window over a provider.
    """
    keyed = batches.with_provider_and_date(clean_all_years).where(F.col("begin_date").isNotNull())
    rest = [c for c in keyed.columns if c not in ("Provider_CCN", "begin_date")]
    return keyed.groupBy("Provider_CCN", "begin_date").agg(
        F.max_by(F.struct(*rest), F.struct("file_year", "record_no")).alias("r"),
        F.count(F.lit(1)).alias("reports"),
    ).select("Provider_CCN", "begin_date", "r.*", "reports")


def resolved_cost_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resolved reports of all landed drops."""
    clean = batches.clean_cost_lines(read_cost_lines(spark, data_dir), per_year=True)
    return resolved_reports(clean)


def amended_report_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and begin date, the report from the latest drop and how many there were."""
    return resolved_cost_reports(spark, data_dir).select(
        "Provider_CCN", "begin_date", "record_no", F.col("file_year").cast("int"), "reports")


def finance_by_state_year(resolved: DataFrame) -> DataFrame:
    """Hospitals, revenue, costs, profit and exact median margin per state and fiscal year.

    The median is found without gathering a state's reports into one task, so the hot
    state costs no more memory than any other.
    """
    keyed = resolved.withColumn("fiscal_year", F.year("begin_date"))
    medians = exact_medians(keyed, ["profit_margin"], ["state_code", "fiscal_year"]).select(
        "state_code", "fiscal_year", F.col("median").alias("median_profit_margin"))
    sums = keyed.groupBy("state_code", "fiscal_year").agg(
        F.count_distinct("Provider_CCN").alias("hospitals"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_costs").alias("total_costs"),
        F.sum(F.col("total_revenue") - F.col("total_costs")).alias("profit"),
    )
    on = [sums.state_code.eqNullSafe(medians.state_code), sums.fiscal_year.eqNullSafe(medians.fiscal_year)]
    return sums.join(medians, on, "left").select(
        sums.state_code, sums.fiscal_year.cast("int").alias("fiscal_year"),
        sums.hospitals.cast("long").alias("hospitals"), sums.total_revenue, sums.total_costs, sums.profit,
        medians.median_profit_margin,
    )


def hospital_finance_trend_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly hospital revenue, costs, profit and median profit margin per state."""
    return finance_by_state_year(resolved_cost_reports(spark, data_dir))


def _clean_wages_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.clean_wage_lines(read_wage_lines(spark, data_dir))


def wage_trend_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occupation title and drop: lines, employment, mean annual median wage and its
    change from the previous year."""
    yearly = _clean_wages_all_years(spark, data_dir).groupBy("occ_title", "file_year").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("tot_emp").alias("employment"),
        F.avg("a_median").alias("mean_annual_median"))
    # A title has at most one row per drop, so this window holds a handful of rows per title.
    prior = Window.partitionBy("occ_title").orderBy("file_year")
    prev_year, prev_value = F.lag("file_year").over(prior), F.lag("mean_annual_median").over(prior)
    change = F.when((prev_year == F.col("file_year") - 1) & (prev_value != 0),
                    F.col("mean_annual_median") / prev_value - 1)
    return yearly.select("occ_title", F.col("file_year").cast("int"), F.col("lines").cast("long"),
                         "employment", "mean_annual_median", change.alias("change_from_prior"))


def hourly_medians_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ``prim_state`` and ``file_year``: ``wage_lines`` and ``mean_hourly_median``, the mean
    hourly median wage with gaps filled by the drop's median. No other wage is filled."""
    numbers = batches.wage_lines_before_fill(read_wage_lines(spark, data_dir))
    filled = impute_medians(numbers.select("prim_state", "file_year", "h_median"), ["h_median"], by=["file_year"])
    return filled.groupBy("prim_state", "file_year").agg(
        F.count(F.lit(1)).alias("wage_lines"), F.avg("h_median").alias("mean_hourly_median"))


def state_cost_and_wage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital costs per state and year beside the state's mean hourly median wage."""
    hospital = finance_by_state_year(resolved_cost_reports(spark, data_dir))
    wages = hourly_medians_by_state(spark, data_dir)
    joined = hospital.join(wages, (hospital.state_code == wages.prim_state)
                           & (hospital.fiscal_year == wages.file_year))
    return joined.select("state_code", F.col("fiscal_year").alias("year"), "hospitals", "total_costs",
                         (F.col("total_costs") / F.col("hospitals")).alias("cost_per_hospital"),
                         F.col("wage_lines").cast("long"), "mean_hourly_median")


def wage_gap_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and drop year: the 25th and 75th percentile of the occupations' annual
    median wage, their spread, and hospital costs per hospital of the same state and year.

    The percentiles are exact and interpolated like Spark's ``percentile``; they are found
    by range partitioning, so a state holding most of the lines is split over many tasks.
    States with wages but no hospital report keep their row with empty hospital columns.
    """
    wages = _clean_wages_all_years(spark, data_dir)
    lines = wages.groupBy("prim_state", "file_year").agg(F.count(F.lit(1)).alias("wage_lines"))
    quartiles = exact_quantiles(wages, ["a_median"], ["prim_state", "file_year"], (0.25, 0.75)).groupBy(
        F.col("prim_state").alias("_state"), F.col("file_year").alias("_year")).agg(
        F.max(F.when(F.col("fraction") == 0.25, F.col("value"))).alias("p25_annual_median"),
        F.max(F.when(F.col("fraction") == 0.75, F.col("value"))).alias("p75_annual_median"))
    wage_side = lines.join(quartiles, F.col("prim_state").eqNullSafe(F.col("_state"))
                           & F.col("file_year").eqNullSafe(F.col("_year")), "left")
    hospital = resolved_cost_reports(spark, data_dir).groupBy(
        F.col("state_code"), F.year("begin_date").alias("fiscal_year")).agg(
        F.count_distinct("Provider_CCN").alias("hospitals"), F.sum("total_costs").alias("total_costs"))
    joined = wage_side.join(hospital, (F.col("state_code") == F.col("prim_state"))
                            & (F.col("fiscal_year") == F.col("file_year")), "left")
    return joined.select(
        F.col("prim_state").alias("state_code"), F.col("file_year").cast("int").alias("year"),
        F.col("wage_lines").cast("long"), "p25_annual_median", "p75_annual_median",
        (F.col("p75_annual_median") - F.col("p25_annual_median")).alias("annual_wage_spread"),
        F.col("hospitals").cast("long"), (F.col("total_costs") / F.col("hospitals")).alias("cost_per_hospital"))


def top_hospitals_by_profit(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most profitable reports per state and fiscal year.

    ``rank <= k`` over a row_number lets Spark cut each group to k rows on the map side
    before the shuffle, so a hot state costs no more than a small one.
    """
    resolved = resolved_cost_reports(spark, data_dir).withColumns({
        "fiscal_year": F.year("begin_date"),
        "profit": F.col("total_revenue") - F.col("total_costs"),
    }).where(F.col("profit").isNotNull())
    order = Window.partitionBy("state_code", "fiscal_year").orderBy(
        F.desc("profit"), F.asc("Provider_CCN"), F.asc("begin_date"))
    return resolved.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "state_code", F.col("fiscal_year").cast("int"), F.col("rank").cast("int"), "Provider_CCN",
        "hospital_name", "profit")


def cost_change_2019_to_2021(spark: SparkSession, data_dir: str, first: int = 2019, last: int = 2021) -> DataFrame:
    """Per provider, total costs in fiscal ``first`` and ``last`` and the relative change."""
    resolved = resolved_cost_reports(spark, data_dir).withColumn("fiscal_year", F.year("begin_date")).where(
        F.col("fiscal_year").isin(first, last))
    per = resolved.groupBy("Provider_CCN").agg(
        F.sum(F.when(F.col("fiscal_year") == first, F.col("total_costs"))).alias("costs_2019"),
        F.sum(F.when(F.col("fiscal_year") == last, F.col("total_costs"))).alias("costs_2021"))
    return per.where(F.col("costs_2019").isNotNull() & F.col("costs_2021").isNotNull()).select(
        "Provider_CCN", "costs_2019", "costs_2021",
        F.when(F.col("costs_2019") != 0, F.col("costs_2021") / F.col("costs_2019") - 1).alias("change"))


def rename_history(versions: DataFrame) -> DataFrame:
    """Per provider with two or more versions: count, first and current name, and whether
    the current name returns to an earlier one. A version without a date is never first
    unless no version has one."""
    current = F.col("IsCurrent") == F.lit(True)
    summary = versions.where(F.col("Provider_CCN").isNotNull()).groupBy("Provider_CCN").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("Hospital_Name", F.struct(F.col("EffectiveDate").isNull(), "EffectiveDate", "HospitalID")).alias("first_name"),
        F.max_by("Hospital_Name", F.when(current, F.col("HospitalID"))).alias("current_name"),
    ).where(F.col("versions") >= 2)
    closed_names = versions.where(~current | F.col("IsCurrent").isNull()).select(
        "Provider_CCN", F.col("Hospital_Name").alias("current_name")).where(
        F.col("current_name").isNotNull()).distinct().withColumn("reverted", F.lit(True))
    return summary.join(closed_names, ["Provider_CCN", "current_name"], "left").select(
        "Provider_CCN", F.col("versions").cast("long"), "first_name", "current_name",
        F.coalesce(F.col("reverted"), F.lit(False)).alias("reverted"))


def hospital_rename_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name history per provider after all drops, flagging names that changed back."""
    return rename_history(scd2_hospital_history(spark, data_dir).table(HOSPITAL.name))


def hospital_version_as_of(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Each report of one drop with the hospital version valid on its begin date."""
    reports = batches.with_provider_and_date(
        batches.clean_cost_lines(read_cost_lines(spark, data_dir, year))).where(
        F.col("begin_date").isNotNull()).select("record_no", "Provider_CCN", "begin_date")
    versions = scd2_hospital_history(spark, data_dir).table(HOSPITAL.name).select(
        F.col("Provider_CCN").alias("_ccn"), "HospitalID", "Hospital_Name", "EffectiveDate", "ExpirationDate")
    valid = ((reports.Provider_CCN == versions._ccn) & (versions.EffectiveDate <= reports.begin_date)
             & (reports.begin_date < versions.ExpirationDate))
    joined = reports.join(versions, valid, "left")
    return joined.groupBy("record_no", "Provider_CCN", "begin_date").agg(
        F.max_by(F.struct("HospitalID", "Hospital_Name"), "HospitalID").alias("v")).select(
        "record_no", "Provider_CCN", "begin_date", F.col("v.HospitalID").alias("HospitalID"),
        F.col("v.Hospital_Name").alias("Hospital_Name"))



# ---- reference SQL (DuckDB) ----------------------------------------------------------------

RESOLVED_CTES = f"""{_sql.cost_clean_ctes('true', per_year=True)},
keyed AS (SELECT *, CAST(provider_ccn AS INTEGER) AS ccn,
                 {_sql.mdy_date('fiscal_year_begin_date')} AS begin_date FROM cost_clean),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ccn, begin_date
                                        ORDER BY file_year DESC, record_no DESC) AS rn,
                  count(*) OVER (PARTITION BY ccn, begin_date) AS reports
           FROM keyed WHERE begin_date IS NOT NULL),
resolved AS (SELECT * FROM ranked WHERE rn = 1)"""

AMENDED_REPORT_RESOLUTION_SQL = f"""
WITH {RESOLVED_CTES}
SELECT ccn AS Provider_CCN, begin_date, record_no, CAST(file_year AS INTEGER) AS file_year, reports FROM resolved"""

_TREND = """trend AS (SELECT state_code, CAST(year(begin_date) AS INTEGER) AS fiscal_year,
       count(DISTINCT ccn) AS hospitals, sum(total_revenue) AS total_revenue,
       sum(total_costs) AS total_costs, sum(total_revenue - total_costs) AS profit,
       median(profit_margin) AS median_profit_margin
FROM resolved GROUP BY 1, 2)"""

HOSPITAL_FINANCE_TREND_BY_STATE_SQL = f"""
WITH {RESOLVED_CTES}, {_TREND}
SELECT * FROM trend"""

TOP_HOSPITALS_BY_PROFIT_SQL = f"""
WITH {RESOLVED_CTES},
p AS (SELECT state_code, CAST(year(begin_date) AS INTEGER) AS fiscal_year, ccn AS Provider_CCN, begin_date,
             hospital_name, total_revenue - total_costs AS profit FROM resolved
      WHERE total_revenue - total_costs IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY state_code, fiscal_year
                                   ORDER BY profit DESC, Provider_CCN, begin_date) AS rank FROM p)
SELECT state_code, fiscal_year, CAST(rank AS INTEGER) AS rank, Provider_CCN, hospital_name, profit
FROM r WHERE rank <= 5"""

COST_CHANGE_2019_TO_2021_SQL = f"""
WITH {RESOLVED_CTES},
per AS (SELECT ccn AS Provider_CCN,
               sum(total_costs) FILTER (WHERE year(begin_date) = 2019) AS costs_2019,
               sum(total_costs) FILTER (WHERE year(begin_date) = 2021) AS costs_2021
        FROM resolved GROUP BY 1)
SELECT Provider_CCN, costs_2019, costs_2021,
       CASE WHEN costs_2019 <> 0 THEN costs_2021 / costs_2019 - 1 END AS change
FROM per WHERE costs_2019 IS NOT NULL AND costs_2021 IS NOT NULL"""

_WAGE_ALL = _sql.wage_clean_ctes("true")

WAGE_TREND_BY_OCCUPATION_SQL = f"""
WITH {_WAGE_ALL},
y AS (SELECT occ_title, CAST(file_year AS INTEGER) AS file_year, count(*) AS lines,
             sum(tot_emp) AS employment, avg(a_median) AS mean_annual_median
      FROM wage_clean GROUP BY 1, 2)
SELECT a.occ_title, a.file_year, a.lines, a.employment, a.mean_annual_median,
       CASE WHEN b.mean_annual_median <> 0 THEN a.mean_annual_median / b.mean_annual_median - 1 END
         AS change_from_prior
FROM y a LEFT JOIN y b ON b.occ_title = a.occ_title AND b.file_year = a.file_year - 1"""

STATE_COST_AND_WAGE_BY_YEAR_SQL = f"""
WITH {RESOLVED_CTES}, {_TREND}, {_WAGE_ALL},
w AS (SELECT prim_state, CAST(file_year AS INTEGER) AS file_year, count(*) AS wage_lines,
             avg(h_median) AS mean_hourly_median FROM wage_clean GROUP BY 1, 2)
SELECT t.state_code, t.fiscal_year AS year, t.hospitals, t.total_costs,
       t.total_costs / t.hospitals AS cost_per_hospital, w.wage_lines, w.mean_hourly_median
FROM trend t JOIN w ON w.prim_state = t.state_code AND w.file_year = t.fiscal_year"""

WAGE_GAP_BY_STATE_SQL = f"""
WITH {RESOLVED_CTES}, {_WAGE_ALL},
w AS (SELECT prim_state, CAST(file_year AS INTEGER) AS year, count(*) AS wage_lines,
             quantile_cont(a_median, 0.25) AS p25, quantile_cont(a_median, 0.75) AS p75
      FROM wage_clean GROUP BY 1, 2),
h AS (SELECT state_code, CAST(year(begin_date) AS INTEGER) AS fiscal_year, count(DISTINCT ccn) AS hospitals,
             sum(total_costs) AS total_costs FROM resolved GROUP BY 1, 2)
SELECT w.prim_state AS state_code, w.year, w.wage_lines, w.p25 AS p25_annual_median,
       w.p75 AS p75_annual_median, w.p75 - w.p25 AS annual_wage_spread, h.hospitals,
       h.total_costs / h.hospitals AS cost_per_hospital
FROM w LEFT JOIN h ON h.state_code = w.prim_state AND h.fiscal_year = w.year"""
