"""Building blocks of the reference SQL kept beside each job (DuckDB dialect).

The SQL restates, independently of the DataFrame code, what a job returns; tests run it
with DuckDB over the same tables, registered as views under their names.
"""

from __future__ import annotations

from starforge.functions.text import DECIMAL_PATTERN, MISSING_TOKENS, WAGE_MARKERS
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


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


TOKENS = "(" + ", ".join(_quote(t) for t in MISSING_TOKENS) + ")"
MARKERS = "(" + ", ".join(_quote(t) for t in WAGE_MARKERS) + ")"


def complete(cols: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL AND {c} NOT IN {TOKENS}" for c in cols)


def missing(cols: list[str]) -> str:
    return "(" + " OR ".join(f"{c} IS NULL OR {c} IN {TOKENS}" for c in cols) + ")"


def number(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, {_quote(DECIMAL_PATTERN)}) "
            f"THEN CAST(trim({expr}, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END")


def money(col: str) -> str:
    return number(f"replace(replace({col}, '$', ''), ',', '')")


def mdy_date(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN "
            f"TRY_CAST(split_part({col}, '/', 3) || '-' || lpad(split_part({col}, '/', 1), 2, '0') || '-' || "
            f"lpad(split_part({col}, '/', 2), 2, '0') AS DATE) END")


def cost_clean_ctes(where: str, per_year: bool = False) -> str:
    """CTEs ending in ``cost_clean``: the cleaned cost lines selected by ``where``."""
    group = (["file_year"] if per_year else []) + COST_FEED_COLUMNS
    parsed = ", ".join(
        money(c) + f" AS {c}" if c in MONEY_COLUMNS
        else number(c) + f" AS {c}" if c == "cost_to_charge_ratio" else c
        for c in COST_FEED_COLUMNS)
    g = ", ".join(group)
    return f"""
cost_complete AS (SELECT * FROM cost_reports WHERE ({where}) AND {complete(COST_FEED_COLUMNS)}),
cost_parsed AS (SELECT record_no, file_year, {parsed} FROM cost_complete),
cost_kept AS (SELECT min(record_no) AS record_no, {g} FROM cost_parsed GROUP BY {g}),
cost_rev AS (SELECT *, net_income_from_service_to_patients + net_revenue_from_medicaid
                       + net_revenue_from_stand_alone_chip AS total_revenue FROM cost_kept),
cost_clean AS (SELECT *,
    CASE WHEN total_revenue <> 0 THEN net_income_from_service_to_patients / total_revenue END AS profit_margin,
    CASE WHEN total_revenue <> 0 THEN total_costs / total_revenue END AS cost_to_revenue_ratio
  FROM cost_rev)"""


def wage_clean_ctes(where: str) -> str:
    """CTEs ending in ``wage_numbers`` (before filling) and ``wage_clean`` (filled, with year)."""
    marked = ", ".join(f"CASE WHEN {c} IN {MARKERS} THEN NULL ELSE {c} END AS {c}" for c in WAGE_FEED_COLUMNS)
    nums = ", ".join([*WAGE_TEXT_COLUMNS, *[number(c) + f" AS {c}" for c in WAGE_COUNT_COLUMNS + WAGE_COLUMNS]])
    medians = ", ".join(f"median({c}) AS m_{c}" for c in WAGE_COLUMNS)
    filled = ", ".join(f"coalesce(n.{c}, m.m_{c}) AS {c}" for c in WAGE_COLUMNS)
    texts = ", ".join(f"n.{c}" for c in WAGE_TEXT_COLUMNS + WAGE_COUNT_COLUMNS)
    return f"""
wage_complete AS (SELECT * FROM wage_estimates WHERE ({where}) AND {complete(WAGE_FEED_COLUMNS)}),
wage_marked AS (SELECT record_no, file_year, {marked} FROM wage_complete),
wage_numbers AS (SELECT record_no, file_year, {nums} FROM wage_marked),
wage_medians AS (SELECT file_year, {medians} FROM wage_numbers GROUP BY file_year),
wage_clean AS (SELECT n.record_no, n.file_year, {texts}, {filled}, n.file_year AS year
  FROM wage_numbers n JOIN wage_medians m USING (file_year))"""


OCCUPATION_KEY = ("CAST(naics AS INTEGER) AS NAICS, occ_title AS OccupationTitle, "
                  "area_title AS AreaName, prim_state AS AreaCode")
WAGE_MEASURES_SQL = ", ".join(f"{src} AS {dst}" for dst, src in WAGE_MEASURES.items())
COST_MEASURES_SQL = ", ".join(f"{src} AS {dst}" for dst, src in COST_MEASURES.items())


def date_parts(col: str = "fiscal_year_begin_date") -> str:
    d = mdy_date(col)
    return (f"CAST(year({d}) AS INTEGER) AS Year, CAST(quarter({d}) AS INTEGER) AS Quarter, "
            f"CAST(month({d}) AS INTEGER) AS Month, CAST(day({d}) AS INTEGER) AS Day")


def dim_date_ctes() -> str:
    """``dim_date``: DateID by first appearance over ``cost_clean``."""
    d = mdy_date("fiscal_year_begin_date")
    return f"""
cost_dates AS (SELECT {d} AS d, min(record_no) AS first_record_no FROM cost_clean
               WHERE {d} IS NOT NULL GROUP BY 1),
dim_date AS (SELECT row_number() OVER (ORDER BY first_record_no) AS DateID,
  CAST(year(d) AS INTEGER) AS Year, CAST(quarter(d) AS INTEGER) AS Quarter,
  CAST(month(d) AS INTEGER) AS Month, CAST(day(d) AS INTEGER) AS Day, d AS Date, first_record_no
  FROM cost_dates)"""
