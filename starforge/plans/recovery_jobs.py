"""Reports on how hospitals and jobs came through the pandemic: costs by calendar quarter,
profits regained, and employment changes beyond the survey's sampling error."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starforge.functions.dates import parse_mdy_date
from starforge.operators.clean import keep_first
from starforge.operators.keys import ordinal_within
from starforge.plans import batches
from starforge.plans import sql_parts as _sql
from starforge.plans.report_jobs import RESOLVED_CTES, resolved_cost_reports
from starforge.plans.trend_jobs import JOB_KEY, profit
from starforge.sources.feeds import read_wage_lines

FALSE_ALARMS = 0.05


def spread_over_quarters(reports: DataFrame) -> DataFrame:
    """One row per report and calendar quarter it covers a day of.

    ``days`` are the covered days; ``total_costs`` and ``profit`` become the part that falls
    on them when the report's sums are spread evenly from ``begin_date`` to ``end_date``."""
    quarters = F.sequence(F.trunc("begin_date", "quarter"), F.col("end_date"), F.expr("interval 3 months"))
    split = reports.withColumn("quarter_start", F.explode(quarters))
    last_day = F.least("end_date", F.date_sub(F.add_months("quarter_start", 3), 1))
    days = F.date_diff(last_day, F.greatest("begin_date", "quarter_start")) + 1
    share = F.col("days") / (F.date_diff("end_date", "begin_date") + 1)
    return split.withColumn("days", days).withColumns({c: F.col(c) * share for c in ("total_costs", "profit")})


def costs_by_calendar_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Costs and profit per state and calendar quarter, although hospitals close their books
    in different months. Reports without a profit or a sound period are left out."""
    reports = resolved_cost_reports(spark, data_dir).select(
        "state_code", "Provider_CCN", "begin_date", parse_mdy_date(F.col("fiscal_year_end_date")).alias("end_date"),
        "total_costs", profit().alias("profit")).where("profit IS NOT NULL AND end_date >= begin_date")
    return spread_over_quarters(reports).groupBy("state_code", "quarter_start").agg(
        F.count_distinct("Provider_CCN").alias("hospitals"), F.sum("days").alias("hospital_days"),
        F.sum("total_costs").alias("total_costs"), F.sum("profit").alias("profit"),
    ).withColumn("cost_per_day", F.col("total_costs") / F.col("hospital_days"))


def recovery_after_pandemic(spark: SparkSession, data_dir: str, before: int = 2019, last: int = 2023) -> DataFrame:
    """How many hospitals that earned less in the year after ``before`` regained their profit.

    Hospitals are followed until they recover or stop reporting, so those that vanish count
    neither as recovered nor as failed. ``share_still_below`` multiplies the yearly shares of
    hospitals at risk that did not recover."""
    yearly = resolved_cost_reports(spark, data_dir).groupBy("Provider_CCN", F.year("begin_date").alias("year")).agg(
        F.sum(profit()).alias("profit"), F.max_by("rural_versus_urban", "begin_date").alias("area")).where("profit IS NOT NULL")
    of_year = lambda column, year: F.max(F.when(F.col("year") == year, F.col(column)))
    hospitals = yearly.groupBy("Provider_CCN").agg(
        of_year("area", before).alias("rural_versus_urban"), of_year("profit", before).alias("old"),
        of_year("profit", before + 1).alias("low"), F.max("year").alias("latest"),
        F.collect_list(F.struct("year", "profit")).alias("years")).where("low < old")
    regained = F.filter("years", lambda y: (y["year"] > before + 1) & (y["profit"] >= F.col("old")))
    followed = hospitals.withColumn("recovery", F.array_min(F.transform(regained, lambda y: y["year"]))).withColumn(
        "fiscal_year", F.explode(F.sequence(F.lit(before + 2), F.lit(last))))
    waiting = (F.col("latest") >= F.col("fiscal_year")) & (F.col("recovery").isNull() | (F.col("recovery") >= F.col("fiscal_year")))
    counts = followed.groupBy("rural_versus_urban", "fiscal_year").agg(
        F.count_if(waiting).alias("at_risk"), F.count_if(F.col("recovery") == F.col("fiscal_year")).alias("recovered"))
    below = F.when(F.col("at_risk") > 0, 1 - F.col("recovered") / F.col("at_risk")).otherwise(1.0)
    so_far = Window.partitionBy("rural_versus_urban").orderBy("fiscal_year").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("share_still_below", F.product(below).over(so_far))


@F.pandas_udf(DoubleType())
def two_sided_probability(z: pd.Series) -> pd.Series:
    """Probability that a standard normal number lies at least as far from zero as ``z``."""
    return (z.abs() / math.sqrt(2)).map(math.erfc)


def largest_accepted(tests: DataFrame, by: str, rate: float) -> DataFrame:
    """Per group of ``by``, the largest probability ``p`` up to which findings count when at most
    a share ``rate`` of them may be false alarms: p <= rate * rank / tests, ranked by p.

    Only rows with p <= rate can pass and they come first in the ranking, so no others are
    ranked. Ranks come from a range partitioning; no task holds a whole group."""
    sizes = tests.groupBy(F.col(by).alias("_group")).agg(F.count(F.lit(1)).alias("_tests"))
    ranked = ordinal_within(tests.where(F.col("p") <= rate).select(by, "p"), [by], ["p"], "_rank")
    passed = ranked.join(sizes, F.col(by) == F.col("_group")).where(F.col("p") <= rate * F.col("_rank") / F.col("_tests"))
    return passed.groupBy("_group").agg(F.max("p").alias("_limit"))


def employment_tests(lines: DataFrame) -> DataFrame:
    """Each job's change of employment against the drop before, in standard errors (``z``)."""
    jobs = keep_first(lines.dropna(subset=JOB_KEY), ["file_year", *JOB_KEY], "record_no", ["tot_emp", "emp_prse"])
    drops = Window.partitionBy(*JOB_KEY).orderBy("file_year")
    error = F.col("tot_emp") * F.col("emp_prse") / 100
    pairs = jobs.withColumn("error", error).withColumns({
        "year_before": F.lag("file_year").over(drops), "old": F.lag("tot_emp").over(drops), "old_error": F.lag("error").over(drops)})
    spread = F.sqrt(F.col("error") * F.col("error") + F.col("old_error") * F.col("old_error"))
    return pairs.where(F.col("year_before") == F.col("file_year") - 1).withColumns(
        {"change": F.col("tot_emp") - F.col("old"), "spread": spread}).where("spread > 0").select(
        *JOB_KEY, F.col("file_year").cast("int"), F.col("tot_emp").alias("employment"), "change",
        (F.col("change") / F.col("spread")).alias("z")).withColumn("p", two_sided_probability("z"))


def significant_employment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose employment changed by more than the survey's sampling error explains, chosen
    so that about one in twenty of a year's findings is a false alarm."""
    tests = employment_tests(batches.wage_lines_before_fill(read_wage_lines(spark, data_dir)))
    limits = F.broadcast(largest_accepted(tests, "file_year", FALSE_ALARMS))  # one row per drop
    return tests.join(limits, F.col("file_year") == F.col("_group"), "left").select(
        *JOB_KEY, "file_year", "employment", "change", "z",
        F.coalesce(F.col("p") <= F.col("_limit"), F.lit(False)).alias("significant"))


COSTS_BY_CALENDAR_QUARTER_SQL = f"""
WITH {RESOLVED_CTES},
r AS (SELECT state_code, ccn, begin_date AS b, {_sql.mdy_date('fiscal_year_end_date')} AS e, total_costs,
             total_revenue - total_costs AS profit FROM resolved),
day AS (SELECT *, CAST(unnest(generate_series(b, e, INTERVAL 1 DAY)) AS DATE) AS d, e - b + 1 AS n
        FROM r WHERE profit IS NOT NULL AND e >= b)
SELECT state_code, CAST(date_trunc('quarter', d) AS DATE) AS quarter_start, count(DISTINCT ccn) AS hospitals,
       count(*) AS hospital_days, sum(total_costs / n) AS total_costs, sum(profit / n) AS profit,
       sum(total_costs / n) / count(*) AS cost_per_day
FROM day GROUP BY 1, 2"""

RECOVERY_AFTER_PANDEMIC_SQL = f"""
WITH {RESOLVED_CTES},
y AS (SELECT ccn, year(begin_date) AS fy, sum(total_revenue - total_costs) AS profit,
             arg_max(rural_versus_urban, begin_date) AS area FROM resolved GROUP BY 1, 2 HAVING profit IS NOT NULL),
hit AS (SELECT a.ccn, a.area, (SELECT max(fy) FROM y WHERE y.ccn = a.ccn) AS latest,
               (SELECT min(fy) FROM y WHERE y.ccn = a.ccn AND fy > 2020 AND y.profit >= a.profit) AS recovery
        FROM y a JOIN y b ON a.ccn = b.ccn AND a.fy = 2019 AND b.fy = 2020 AND b.profit < a.profit),
n AS (SELECT area, fy, count(*) FILTER (WHERE latest >= fy AND coalesce(recovery, 9999) >= fy) AS at_risk,
             count(*) FILTER (WHERE recovery = fy) AS recovered
      FROM hit, (VALUES (2021), (2022), (2023)) AS v(fy) GROUP BY 1, 2)
SELECT area AS rural_versus_urban, fy AS fiscal_year, at_risk, recovered,
       product(CASE WHEN at_risk > 0 THEN 1 - recovered / at_risk ELSE 1 END) OVER (PARTITION BY area ORDER BY fy) AS share_still_below
FROM n"""
