"""Jobs that model one cleaned drop into dimension, staging and measurement rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import rank_by_number
from starforge.plans import batches
from starforge.plans import sql_parts as _sql
from starforge.sources.feeds import read_cost_lines, read_wage_lines


def _clean_cost(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return batches.clean_cost_lines(read_cost_lines(spark, data_dir, year))


def _wage_keys(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return batches.wage_lines_without_fill(read_wage_lines(spark, data_dir, year))


def _clean_wage(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return batches.clean_wage_lines(read_wage_lines(spark, data_dir, year))


def dim_hospital(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """One row per provider: its first cleaned line's name and record_no."""
    return batches.dim_hospital_rows(_clean_cost(spark, data_dir, year)).select(
        "Provider_CCN", "Hospital_Name", "first_record_no")


def dim_geography(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """One row per (state, county, city): its first cleaned line's status and record_no."""
    return batches.dim_geography_rows(_clean_cost(spark, data_dir, year)).select(
        "State_Code", "County", "City", "RuralVsUrban", "first_record_no")


def dim_date(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Each distinct begin date, DateID by first appearance."""
    return batches.dim_date_rows(_clean_cost(spark, data_dir, year)).select(
        "DateID", "Year", "Quarter", "Month", "Day")


def dim_occupation(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """One occupation row per cleaned wage line (natural keys may repeat)."""
    return batches.dim_occupation_rows(_wage_keys(spark, data_dir, year))


def stage_health_care_cost(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Cost staging rows of one drop."""
    return batches.stage_health_care_cost_rows(_clean_cost(spark, data_dir, year))


def stage_financial(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Financial staging rows of one drop."""
    return batches.stage_financial_rows(_clean_cost(spark, data_dir, year))


def stage_demographic(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Wage staging rows of one drop."""
    return batches.stage_demographic_rows(_clean_wage(spark, data_dir, year))


def financial_measurement_rows(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Per-report provider, charges, income, profit, begin date and state."""
    return batches.financial_measurement_rows(_clean_cost(spark, data_dir, year))


def demographic_measurement_keys(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Cleaned wage lines projected onto the four-column occupation key."""
    return batches.dim_occupation_rows(_wage_keys(spark, data_dir, year)).select(
        "record_no", "NAICS", "OccupationTitle", "AreaName", "AreaCode")


def transform_batch(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Clean one drop's two feeds once and count each of the seven modelled outputs."""
    model = batches.transform_batch(read_cost_lines(spark, data_dir, year),
                                    read_wage_lines(spark, data_dir, year))
    outputs = {
        "dim_hospital": model.hospitals, "dim_geography": model.places, "dim_date": model.dates,
        "dim_occupation": model.occupations, "stage_financial": model.stage_financial,
        "stage_demographic": model.stage_demographic,
        "stage_health_care_cost": model.stage_health_care_cost,
    }
    try:
        counts = [(name, df.count()) for name, df in outputs.items()]
    finally:
        model.release()
    return spark.createDataFrame(counts, "output string, rows bigint")


def _with_calendar_date(dates: DataFrame) -> DataFrame:
    """Date dimension rows with their calendar date; one row per day, so broadcast."""
    return F.broadcast(dates.withColumn("Date", F.make_date("Year", "Month", "Day")))


def merge_date_to_financial(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Financial measurement rows whose begin date is in the drop's date dimension."""
    clean = _clean_cost(spark, data_dir, year)
    rows = batches.financial_measurement_rows(clean)
    dates = _with_calendar_date(batches.dim_date_rows(clean)).select("Date")
    return rows.join(dates, "Date").select(
        "record_no", "ProviderCCN", "MedicaidCharges", "StandAloneCHIPCharges", "TotalIncome",
        "Profit", "NetIncome", "Date")


#: Copies of one row that a task makes at a time.
COPY_BLOCK = 1000


def _repeat_by_matches(left: DataFrame, right_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Each left row once per right row with null-safe equal ``keys`` (once if none).

    The right side is reduced to a count per key first, then each left row is repeated
    that many times, so a hot key is never paired row by row inside one task. Copies are
    made in blocks that are dealt over all tasks, so those of a hot key are made by many.
    """
    counts = right_keys.groupBy(*keys).agg(F.count(F.lit(1)).alias("_matches"))
    cond = [left[k].eqNullSafe(counts[k]) for k in keys]
    joined = left.join(counts, cond, "left").select(*[left[c] for c in left.columns], "_matches")
    blocks = joined.withColumn("_matches", F.coalesce("_matches", F.lit(1))).withColumn(
        "_from", F.explode(F.sequence(F.lit(1), F.col("_matches"), F.lit(COPY_BLOCK))))
    dealt = blocks.repartition(*[F.col(c) for c in left.columns], "_from")
    last = F.least(F.col("_matches"), F.col("_from") + COPY_BLOCK - 1)
    return dealt.withColumn("_copy", F.explode(F.sequence("_from", last))).drop("_matches", "_from", "_copy")


def merge_cost_to_financial(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Financial rows (CostID, Date_Key) left-joined to cost rows on net income and charges.

    Every output column comes from the financial side, so a row is repeated once per
    matching cost row instead of materialising the pairs.
    """
    clean = _clean_cost(spark, data_dir, year)
    rows = rank_by_number(batches.financial_measurement_rows(clean), ["record_no"], "CostID")
    dates = _with_calendar_date(batches.dim_date_rows(clean)).select("Date", F.col("DateID").alias("Date_Key"))
    left = rows.join(dates, "Date", "left")
    keys = ["NetIncome", "MedicaidCharges", "StandAloneCHIPCharges"]
    right = batches.stage_health_care_cost_rows(clean).select(*keys)
    return _repeat_by_matches(left, right, keys).select(
        "CostID", "Date_Key", "ProviderCCN", "TotalIncome", "Profit")


def merge_occupation_to_demographic(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Wage key rows left-joined to the wage rows of their occupation key (null-safe)."""
    clean = _wage_keys(spark, data_dir, year)
    keys = ["NAICS", "OccupationTitle", "AreaName", "AreaCode"]
    left = batches.dim_occupation_rows(clean).select("record_no", *keys)
    # The wage columns of the right side do not change which rows match, only the key does.
    right = batches.dim_occupation_rows(clean).select(*keys)
    return _repeat_by_matches(left, right, keys).select(
        "record_no", "OccupationTitle", "AreaName", "AreaCode")


def top1_latest_date(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Per hospital name, the staging row paired with the highest DateID of its year."""
    clean = _clean_cost(spark, data_dir, year)
    staging = batches.stage_financial_rows(clean)
    # One row per calendar year: broadcast.
    tops = F.broadcast(batches.dim_date_rows(clean).groupBy("Year").agg(F.max("DateID").alias("DateID")))
    paired = staging.join(tops, "Year")
    return paired.groupBy("HospitalName").agg(
        F.max_by(F.struct("DateID", "record_no"), F.struct(F.col("DateID"), -F.col("record_no"))).alias("k")
    ).select("HospitalName", "k.DateID", "k.record_no")


# ---- reference SQL (DuckDB) ----------------------------------------------------------------


_COST_2022 = _sql.cost_clean_ctes("file_year = 2022")
_WAGE_2022 = _sql.wage_clean_ctes("file_year = 2022")

DIM_HOSPITAL_SQL = f"""
WITH {_COST_2022}
SELECT CAST(provider_ccn AS INTEGER) AS Provider_CCN, arg_min(hospital_name, record_no) AS Hospital_Name,
       min(record_no) AS first_record_no
FROM cost_clean GROUP BY 1"""

DIM_GEOGRAPHY_SQL = f"""
WITH {_COST_2022}
SELECT state_code AS State_Code, county AS County, city AS City,
       arg_min(rural_versus_urban, record_no) AS RuralVsUrban, min(record_no) AS first_record_no
FROM cost_clean GROUP BY 1, 2, 3"""

DIM_DATE_SQL = f"""
WITH {_COST_2022}, {_sql.dim_date_ctes()}
SELECT DateID, Year, Quarter, Month, Day FROM dim_date"""

DIM_OCCUPATION_SQL = f"""
WITH {_WAGE_2022}
SELECT record_no, CAST(naics AS INTEGER) AS NAICS, occ_title AS OccupationTitle, occ_code AS IndustryGroup,
       area_title AS AreaName, prim_state AS AreaCode FROM wage_clean"""

STAGE_HEALTH_CARE_COST_SQL = f"""
WITH {_COST_2022}
SELECT record_no, {_sql.date_parts()}, CAST(provider_ccn AS INTEGER) AS ProviderCCN,
       hospital_name AS HospitalName, state_code AS StateCode, county AS County, city AS City,
       {_sql.COST_MEASURES_SQL}
FROM cost_clean"""

STAGE_FINANCIAL_SQL = f"""
WITH {_COST_2022}
SELECT record_no, hospital_name AS HospitalName, state_code AS StateCode, county AS County, city AS City,
       {_sql.date_parts()}, total_revenue AS TotalIncome, total_revenue - total_costs AS Profit,
       profit_margin AS ProfitMargin, CAST(provider_ccn AS INTEGER) AS ProviderCCN
FROM cost_clean"""

STAGE_DEMOGRAPHIC_SQL = f"""
WITH {_WAGE_2022}
SELECT record_no, {_sql.OCCUPATION_KEY}, CAST(year AS INTEGER) AS Year, {_sql.WAGE_MEASURES_SQL}
FROM wage_clean"""

FINANCIAL_MEASUREMENT_ROWS_SQL = f"""
WITH {_COST_2022}
SELECT record_no, CAST(provider_ccn AS INTEGER) AS ProviderCCN, medicaid_charges AS MedicaidCharges,
       stand_alone_chip_charges AS StandAloneCHIPCharges, total_revenue AS TotalIncome,
       total_revenue - total_costs AS Profit, net_income AS NetIncome,
       {_sql.mdy_date('fiscal_year_begin_date')} AS Date, state_code AS StateCode
FROM cost_clean"""

DEMOGRAPHIC_MEASUREMENT_KEYS_SQL = f"""
WITH {_WAGE_2022}
SELECT record_no, {_sql.OCCUPATION_KEY} FROM wage_clean"""

MERGE_DATE_TO_FINANCIAL_SQL = f"""
WITH {_COST_2022}, {_sql.dim_date_ctes()}
SELECT c.record_no, CAST(c.provider_ccn AS INTEGER) AS ProviderCCN, c.medicaid_charges AS MedicaidCharges,
       c.stand_alone_chip_charges AS StandAloneCHIPCharges, c.total_revenue AS TotalIncome,
       c.total_revenue - c.total_costs AS Profit, c.net_income AS NetIncome, d.Date
FROM cost_clean c JOIN dim_date d ON {_sql.mdy_date('c.fiscal_year_begin_date')} = d.Date"""

MERGE_COST_TO_FINANCIAL_SQL = f"""
WITH {_COST_2022}, {_sql.dim_date_ctes()},
fin AS (SELECT row_number() OVER (ORDER BY record_no) AS CostID, d.DateID AS Date_Key,
               CAST(c.provider_ccn AS INTEGER) AS ProviderCCN, c.total_revenue AS TotalIncome,
               c.total_revenue - c.total_costs AS Profit, c.net_income, c.medicaid_charges, c.stand_alone_chip_charges
        FROM cost_clean c LEFT JOIN dim_date d ON {_sql.mdy_date('c.fiscal_year_begin_date')} = d.Date)
SELECT f.CostID, f.Date_Key, f.ProviderCCN, f.TotalIncome, f.Profit
FROM fin f LEFT JOIN cost_clean r
  ON f.net_income IS NOT DISTINCT FROM r.net_income AND f.medicaid_charges IS NOT DISTINCT FROM r.medicaid_charges
 AND f.stand_alone_chip_charges IS NOT DISTINCT FROM r.stand_alone_chip_charges"""

MERGE_OCCUPATION_TO_DEMOGRAPHIC_SQL = f"""
WITH {_WAGE_2022}, k AS (SELECT record_no, {_sql.OCCUPATION_KEY} FROM wage_clean)
SELECT l.record_no, l.OccupationTitle, l.AreaName, l.AreaCode
FROM k l LEFT JOIN k r
  ON l.NAICS IS NOT DISTINCT FROM r.NAICS AND l.OccupationTitle IS NOT DISTINCT FROM r.OccupationTitle
 AND l.AreaName IS NOT DISTINCT FROM r.AreaName AND l.AreaCode IS NOT DISTINCT FROM r.AreaCode"""

TOP1_LATEST_DATE_SQL = f"""
WITH {_sql.cost_clean_ctes('file_year = 2019')}, {_sql.dim_date_ctes()},
staged AS (SELECT record_no, hospital_name, CAST(year({_sql.mdy_date('fiscal_year_begin_date')}) AS INTEGER) AS Year
           FROM cost_clean),
paired AS (SELECT s.hospital_name, d.DateID, s.record_no FROM staged s JOIN dim_date d ON s.Year = d.Year)
SELECT hospital_name AS HospitalName, DateID, record_no FROM (
  SELECT *, row_number() OVER (PARTITION BY hospital_name ORDER BY DateID DESC, record_no) AS rn FROM paired)
WHERE rn = 1"""
