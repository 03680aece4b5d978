"""Clean one or more yearly drops and model them into dimension and staging rows.

Every function here is lazy: it returns a DataFrame plan. ``record_no`` is the landing
position of a line and decides which line counts as first. With several drops at once,
every step is also keyed by ``file_year`` so drops never mix (repeats, medians, firsts).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import (
    parse_currency,
    parse_decimal,
    parse_digits,
    parse_mdy_date,
    safe_ratio,
)
from starforge.operators.clean import (
    change_alike,
    distinct_first,
    drop_incomplete,
    impute_medians,
    keep_first,
    markers_to_null,
)
from starforge.operators.keys import rank_by_number
from starforge.plans.model import (
    COST_FEED_COLUMNS,
    COST_MEASURES,
    MONEY_COLUMNS,
    WAGE_COLUMNS,
    WAGE_COUNT_COLUMNS,
    WAGE_FEED_COLUMNS,
    WAGE_MEASURES,
    WAGE_TEXT_COLUMNS,
)

# ---- cost feed ---------------------------------------------------------------------------


def parse_cost_amounts(lines: DataFrame) -> DataFrame:
    """Money columns and the cost-to-charge ratio as doubles; unparseable text -> null."""
    return change_alike(lines, MONEY_COLUMNS, lambda amount: parse_currency(amount)).withColumn(
        "cost_to_charge_ratio", parse_decimal(F.col("cost_to_charge_ratio")))


def add_financial_measures(df: DataFrame) -> DataFrame:
    """total_revenue, profit_margin and cost_to_revenue_ratio of a parsed report.

    The margin is service income over total revenue (not profit over revenue). A zero or
    null total revenue gives null ratios.
    """
    revenue = (F.col("net_income_from_service_to_patients") + F.col("net_revenue_from_medicaid")
               + F.col("net_revenue_from_stand_alone_chip"))
    return df.withColumn("total_revenue", revenue).withColumns({
        "profit_margin": safe_ratio(F.col("net_income_from_service_to_patients"), F.col("total_revenue")),
        "cost_to_revenue_ratio": safe_ratio(F.col("total_costs"), F.col("total_revenue")),
    })


def clean_cost_lines(lines: DataFrame, per_year: bool = False) -> DataFrame:
    """Drop incomplete lines, parse money, drop repeated lines, add revenue and ratios.

    Repeats are lines equal in all 18 feed columns after parsing (nulls equal); the one
    with the smallest record_no stays. With ``per_year`` repeats are found within a drop
    and ``file_year`` is kept.
    """
    group = (["file_year"] if per_year else []) + COST_FEED_COLUMNS
    complete = drop_incomplete(lines, COST_FEED_COLUMNS)
    kept = distinct_first(parse_cost_amounts(complete), group, "record_no")
    return add_financial_measures(kept).select(
        "record_no", *group, "total_revenue", "profit_margin", "cost_to_revenue_ratio"
    )


def with_provider_and_date(clean: DataFrame) -> DataFrame:
    """Add Provider_CCN (all-digit text as int; other text fails) and the parsed begin date."""
    return clean.withColumns({
        "Provider_CCN": parse_digits(F.col("provider_ccn"), "provider_ccn"),
        "begin_date": parse_mdy_date(F.col("fiscal_year_begin_date")),
    })


# ---- wage feed ---------------------------------------------------------------------------


def read_wage_numbers(df: DataFrame) -> DataFrame:
    """Wage, employment and error columns as doubles; other text (such as '**') -> null."""
    return change_alike(df, WAGE_COLUMNS + WAGE_COUNT_COLUMNS, parse_decimal)


def wage_lines_before_fill(lines: DataFrame) -> DataFrame:
    """Complete wage lines with markers nulled and numbers read, before median filling."""
    complete = drop_incomplete(lines, WAGE_FEED_COLUMNS)
    return read_wage_numbers(markers_to_null(complete, WAGE_FEED_COLUMNS))


def clean_wage_lines(lines: DataFrame) -> DataFrame:
    """Drop incomplete lines, null markers, read numbers, fill wages with the drop's median.

    Medians are exact and per ``file_year``; the median table has one row per drop.
    No line is deduplicated. ``year`` is the drop's year.
    """
    return fill_wages(wage_lines_before_fill(lines))


def fill_wages(numbers: DataFrame) -> DataFrame:
    """The second half of ``clean_wage_lines``, for lines whose numbers have been read."""
    filled = impute_medians(numbers, WAGE_COLUMNS, by=["file_year"])
    return filled.select(
        "record_no", "file_year", *WAGE_TEXT_COLUMNS, *WAGE_COUNT_COLUMNS, *WAGE_COLUMNS,
        F.col("file_year").alias("year"),
    )


def wage_lines_without_fill(lines: DataFrame) -> DataFrame:
    """The same lines as ``clean_wage_lines`` for jobs that return no wages: missing wages stay
    null, which saves the medians."""
    return wage_lines_before_fill(lines).withColumn("year", F.col("file_year"))


def with_occupation_key(clean: DataFrame) -> DataFrame:
    """The four-column occupation key and the industry group of cleaned wage lines."""
    return clean.withColumns({
        "NAICS": parse_digits(F.col("naics"), "naics"),
        "OccupationTitle": F.col("occ_title"),
        "IndustryGroup": F.col("occ_code"),
        "AreaName": F.col("area_title"),
        "AreaCode": F.col("prim_state"),
    })


# ---- dimension rows ----------------------------------------------------------------------


def dim_hospital_rows(clean_cost: DataFrame) -> DataFrame:
    """Provider_CCN, Hospital_Name and first_record_no: first cleaned line per provider."""
    df = clean_cost.withColumns({
        "Provider_CCN": parse_digits(F.col("provider_ccn"), "provider_ccn"),
        "Hospital_Name": F.col("hospital_name"),
    })
    return keep_first(df, ["Provider_CCN"], "record_no", ["Hospital_Name"], first_as="first_record_no")


def dim_geography_rows(clean_cost: DataFrame) -> DataFrame:
    """State_Code, County, City, RuralVsUrban, first_record_no: first cleaned line per place."""
    df = clean_cost.withColumns({
        "State_Code": F.col("state_code"), "County": F.col("county"), "City": F.col("city"),
        "RuralVsUrban": F.col("rural_versus_urban"),
    })
    return keep_first(df, ["State_Code", "County", "City"], "record_no", ["RuralVsUrban"],
                      first_as="first_record_no")


def distinct_dates(clean_cost: DataFrame) -> DataFrame:
    """Each distinct parsed begin date with Year, Quarter, Month, Day and first_record_no."""
    d = parse_mdy_date(F.col("fiscal_year_begin_date"))
    dates = clean_cost.select("record_no", d.alias("_date")).where(F.col("_date").isNotNull())
    return dates.groupBy("_date").agg(F.min("record_no").alias("first_record_no")).select(
        F.year("_date").alias("Year"), F.quarter("_date").alias("Quarter"),
        F.month("_date").alias("Month"), F.dayofmonth("_date").alias("Day"), "first_record_no",
    )


def dim_date_rows(clean_cost: DataFrame) -> DataFrame:
    """DateID (rank of first appearance), Year, Quarter, Month, Day; plus first_record_no."""
    return rank_by_number(distinct_dates(clean_cost), ["first_record_no"], "DateID").select(
        "DateID", "Year", "Quarter", "Month", "Day", "first_record_no"
    )


def dim_occupation_rows(clean_wage: DataFrame) -> DataFrame:
    """One row per cleaned wage line: record_no and the occupation columns (not deduplicated)."""
    return with_occupation_key(clean_wage).select(
        "record_no", "NAICS", "OccupationTitle", "IndustryGroup", "AreaName", "AreaCode"
    )


def occupation_batch(clean_wage: DataFrame) -> DataFrame:
    """dim_occupation reduced to its first line per natural key, for loading."""
    return keep_first(dim_occupation_rows(clean_wage),
                      ["NAICS", "OccupationTitle", "AreaName", "AreaCode"], "record_no",
                      ["IndustryGroup"], first_as="first_record_no")


# ---- staging rows ------------------------------------------------------------------------


def _date_columns(col: str = "fiscal_year_begin_date") -> dict:
    d = parse_mdy_date(F.col(col))
    return {"Year": F.year(d), "Quarter": F.quarter(d), "Month": F.month(d), "Day": F.dayofmonth(d)}


def stage_health_care_cost_rows(clean_cost: DataFrame) -> DataFrame:
    """Cost staging: date parts, provider, hospital, place and the eight cost measures."""
    return clean_cost.withColumns(_date_columns()).select(
        "record_no", "Year", "Quarter", "Month", "Day",
        parse_digits(F.col("provider_ccn"), "provider_ccn").alias("ProviderCCN"),
        F.col("hospital_name").alias("HospitalName"), F.col("state_code").alias("StateCode"),
        F.col("county").alias("County"), F.col("city").alias("City"),
        *[F.col(src).alias(dst) for dst, src in COST_MEASURES.items()],
    )


def stage_financial_rows(clean_cost: DataFrame) -> DataFrame:
    """Financial staging: hospital, place, date parts, TotalIncome, Profit, ProfitMargin.

    ProviderCCN and Month ride along so facts can also be keyed exactly.
    """
    return clean_cost.withColumns(_date_columns()).select(
        "record_no", F.col("hospital_name").alias("HospitalName"),
        F.col("state_code").alias("StateCode"), F.col("county").alias("County"),
        F.col("city").alias("City"), "Year", "Quarter", "Day",
        F.col("total_revenue").alias("TotalIncome"),
        (F.col("total_revenue") - F.col("total_costs")).alias("Profit"),
        F.col("profit_margin").alias("ProfitMargin"),
        parse_digits(F.col("provider_ccn"), "provider_ccn").alias("ProviderCCN"), "Month",
    )


def stage_demographic_rows(clean_wage: DataFrame) -> DataFrame:
    """Wage staging: occupation key, Year and seven wage measures per cleaned line."""
    return with_occupation_key(clean_wage).select(
        "record_no", "NAICS", "OccupationTitle", "AreaName", "AreaCode",
        F.col("year").cast("int").alias("Year"),
        *[F.col(src).alias(dst) for dst, src in WAGE_MEASURES.items()],
    )


def financial_measurement_rows(clean_cost: DataFrame) -> DataFrame:
    """Per-report provider, charges, income, profit, begin date and state."""
    return clean_cost.select(
        "record_no", parse_digits(F.col("provider_ccn"), "provider_ccn").alias("ProviderCCN"),
        F.col("medicaid_charges").alias("MedicaidCharges"),
        F.col("stand_alone_chip_charges").alias("StandAloneCHIPCharges"),
        F.col("total_revenue").alias("TotalIncome"),
        (F.col("total_revenue") - F.col("total_costs")).alias("Profit"),
        F.col("net_income").alias("NetIncome"),
        parse_mdy_date(F.col("fiscal_year_begin_date")).alias("Date"),
        F.col("state_code").alias("StateCode"),
    )


def spread(lines: DataFrame) -> DataFrame:
    """A drop's lines dealt over all tasks.

    They lie together in their table, so a few tasks read them all. Reading their text as
    numbers takes far longer than moving them.
    """
    return lines.repartition("record_no")


class BatchModel(NamedTuple):
    """One drop cleaned once and modelled into four dimensions and three staging tables.

    ``release`` frees the memory that the cleaned lines take, once the tables are written.
    """

    release: Callable[[], None]
    clean_cost: DataFrame
    clean_wage: DataFrame
    hospitals: DataFrame
    places: DataFrame
    dates: DataFrame
    occupations: DataFrame
    stage_financial: DataFrame
    stage_demographic: DataFrame
    stage_health_care_cost: DataFrame


def transform_batch(cost_lines: DataFrame, wage_lines: DataFrame) -> BatchModel:
    """Clean both feeds of one drop once (persisted) and derive all seven outputs."""
    clean_cost = clean_cost_lines(spread(cost_lines)).persist()
    wage_numbers = wage_lines_before_fill(spread(wage_lines)).persist()
    clean_wage = fill_wages(wage_numbers)

    def release() -> None:
        clean_cost.unpersist()
        wage_numbers.unpersist()

    return BatchModel(
        release,
        clean_cost, clean_wage,
        dim_hospital_rows(clean_cost), dim_geography_rows(clean_cost),
        distinct_dates(clean_cost), dim_occupation_rows(clean_wage),
        stage_financial_rows(clean_cost), stage_demographic_rows(clean_wage),
        stage_health_care_cost_rows(clean_cost),
    )
