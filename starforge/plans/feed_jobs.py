"""Jobs over the landed feeds: extraction, parsing, cleaning and load-size reports.

Every job takes a SparkSession and the folder holding the landed tables, and returns a
lazy DataFrame. Single-drop jobs take the drop's year as a parameter.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import is_missing, parse_currency as currency, parse_decimal, parse_mdy_date
from starforge.operators.clean import (
    column_medians,
    column_null_counts,
    distinct_first,
    drop_incomplete,
    head_rows,
    keep_first,
    markers_to_null as null_markers_in,
)
from starforge.operators.keys import rank_by_number
from starforge.plans import batches
from starforge.plans import sql_parts as _sql
from starforge.plans.model import (
    COST_FEED_COLUMNS,
    MONEY_COLUMNS,
    WAGE_COLUMNS,
    WAGE_FEED_COLUMNS,
)
from starforge.session import new_run_folder
from starforge.sources.feeds import read_cost_lines, read_wage_lines


def extract_feed_subset(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """The 18 feed columns of one cost drop, lines with any missing cell dropped."""
    lines = read_cost_lines(spark, data_dir, year)
    return drop_incomplete(lines, COST_FEED_COLUMNS).select("record_no", *COST_FEED_COLUMNS)


def parse_currency(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """The eight money columns of every line of one cost drop as numbers (else null)."""
    lines = read_cost_lines(spark, data_dir, year)
    return lines.select("record_no", *[currency(F.col(m)).alias(m) for m in MONEY_COLUMNS])


def markers_to_null(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Every line of one wage drop with whole-cell '#' and '*' turned into null."""
    lines = read_wage_lines(spark, data_dir, year)
    return null_markers_in(lines, WAGE_FEED_COLUMNS).select("record_no", *WAGE_FEED_COLUMNS)


def fiscal_date_parts(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Year, quarter, month and day of each line's fiscal-year begin date (null if unparsed)."""
    d = parse_mdy_date(F.col("fiscal_year_begin_date"))
    return read_cost_lines(spark, data_dir, year).select(
        "record_no", F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.month(d).alias("month"), F.dayofmonth(d).alias("day"))


def clean_hospital_feed(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """One cost drop cleaned: complete, parsed, without repeated lines, with revenue and ratios."""
    return batches.clean_cost_lines(read_cost_lines(spark, data_dir, year))


def financial_measures(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Total revenue, profit, profit margin and cost-to-revenue ratio per cleaned report."""
    clean = batches.clean_cost_lines(read_cost_lines(spark, data_dir, year))
    return clean.select("record_no", "total_revenue",
                        (F.col("total_revenue") - F.col("total_costs")).alias("profit"),
                        "profit_margin", "cost_to_revenue_ratio")


def distinct_report_rows(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Groups of equal cost lines after parsing: first record_no and the number of copies."""
    lines = drop_incomplete(read_cost_lines(spark, data_dir, year), COST_FEED_COLUMNS)
    parsed = batches.parse_cost_amounts(lines)
    return distinct_first(parsed, COST_FEED_COLUMNS, "record_no", count_as="copies").select(
        "record_no", "copies")


def clean_wage_feed(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """One wage drop cleaned: complete, markers nulled, numbers read, gaps filled by median."""
    clean = batches.clean_wage_lines(read_wage_lines(spark, data_dir, year))
    return clean.select("record_no", *[c for c in WAGE_FEED_COLUMNS], F.col("year").cast("int"))


def impute_wage_medians(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Each wage column's exact median over one drop and the number of gaps it fills."""
    numbers = batches.wage_lines_before_fill(read_wage_lines(spark, data_dir, year))
    medians = column_medians(numbers, WAGE_COLUMNS)
    gaps = column_null_counts(numbers, WAGE_COLUMNS)
    both = medians.select(*[F.col(c).alias(f"m_{c}") for c in WAGE_COLUMNS]).crossJoin(
        gaps.select(*[F.col(c).alias(f"n_{c}") for c in WAGE_COLUMNS]))
    stacked = F.stack(F.lit(len(WAGE_COLUMNS)), *[x for c in WAGE_COLUMNS for x in (
        F.lit(c), F.col(f"m_{c}"), F.col(f"n_{c}"))])
    return both.select(stacked.alias("wage_column", "median", "filled")).select(
        "wage_column", F.col("median").cast("double"), F.col("filled").cast("long"))


def approx_impute_wage_medians(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per drop and wage column, a median estimate within a rank error of 1/accuracy of n.

    ``percentile_approx`` keeps a fixed-size sketch per group, so memory does not grow with
    the data; the exact gap count comes from the same single pass.
    """
    numbers = batches.wage_lines_before_fill(read_wage_lines(spark, data_dir))
    long = numbers.select("file_year", F.explode(F.array(*[
        F.struct(F.lit(c).alias("wage_column"), F.col(c).alias("value")) for c in WAGE_COLUMNS
    ])).alias("v")).select("file_year", "v.*")
    return long.groupBy("file_year", "wage_column").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median_estimate"),
        F.count_if(F.col("value").isNull()).cast("long").alias("filled"),
    ).select(F.col("file_year").cast("int"), "wage_column", F.col("median_estimate").cast("double"), "filled")


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and drop: raw lines, complete lines and lines kept by cleaning."""
    cost = read_cost_lines(spark, data_dir)
    wage = read_wage_lines(spark, data_dir)

    def sizes(feed: str, lines: DataFrame, cols: list[str]) -> DataFrame:
        miss = None
        for c in cols:
            m = is_missing(F.col(c))
            miss = m if miss is None else miss | m
        return lines.groupBy("file_year").agg(F.count(F.lit(1)).alias("raw_rows"),
                                              F.count_if(~miss).alias("complete_rows")).withColumn(
            "feed", F.lit(feed))

    cost_kept = batches.clean_cost_lines(cost, per_year=True).groupBy("file_year").agg(
        F.count(F.lit(1)).alias("kept_rows"))
    cost_sizes = sizes("cost", cost, COST_FEED_COLUMNS).join(cost_kept, "file_year", "left")
    wage_sizes = sizes("wage", wage, WAGE_FEED_COLUMNS).withColumn("kept_rows", F.col("complete_rows"))
    return cost_sizes.unionByName(wage_sizes).select(
        "feed", F.col("file_year").cast("int"), F.col("raw_rows").cast("long"),
        F.col("complete_rows").cast("long"), F.coalesce(F.col("kept_rows"), F.lit(0)).cast("long").alias("kept_rows"))


def head_cleaned_rows(spark: SparkSession, data_dir: str, year: int = 2021, n: int = 100) -> DataFrame:
    """The first ``n`` cleaned rows of each feed of one drop, in file order."""
    cost = batches.clean_cost_lines(read_cost_lines(spark, data_dir, year))
    wage = batches.wage_lines_without_fill(read_wage_lines(spark, data_dir, year))
    return (head_rows(cost.select("record_no"), n, "record_no").select(F.lit("cost").alias("feed"), "record_no")
            .unionByName(head_rows(wage.select("record_no"), n, "record_no").select(
                F.lit("wage").alias("feed"), "record_no")))


def dedupe_keep_first(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Per place key of the cleaned cost drop: the first row's record_no and status, and rows."""
    clean = batches.clean_cost_lines(read_cost_lines(spark, data_dir, year))
    return keep_first(clean, ["state_code", "county", "city"], "record_no",
                      ["record_no", "rural_versus_urban"], count_as="rows").select(
        "state_code", "county", "city", "record_no", "rural_versus_urban", "rows")


def composite_key_label(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Each place with its '_'-joined label and how many different places share the label."""
    from starforge.functions import composite_label

    places = batches.dim_geography_rows(batches.clean_cost_lines(read_cost_lines(spark, data_dir, year)))
    labelled = places.select(F.col("State_Code").alias("state_code"), F.col("County").alias("county"),
                             F.col("City").alias("city"),
                             composite_label(F.col("State_Code"), F.col("County"), F.col("City")).alias("label"))
    shared = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("places"))
    return labelled.join(shared, "label").select("state_code", "county", "city", "label", "places")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned wage lines of every drop numbered 1..n by record_no, without gaps."""
    clean = batches.wage_lines_without_fill(read_wage_lines(spark, data_dir))
    return rank_by_number(clean.select("record_no"), ["record_no"], "row_key")


# ---- validation --------------------------------------------------------------------------

_DIGITS = r"^[0-9]+$"


def _first_missing(columns: list[str]):
    return functools.reduce(operator.or_, [is_missing(F.col(c)) for c in columns])


def validate_cost_lines(cost: DataFrame) -> DataFrame:
    """Raw cost lines, all cells kept, with the first ``reason`` each cannot load, or 'ok'.

    Reasons in order: 'missing' (a missing cell), 'unparseable' (a code, amount, ratio or
    date that does not read), 'duplicate' (an earlier 'ok' line of the same drop equal
    after parsing).
    """
    read = cost.withColumns({"_amounts": F.transform(F.array(*MONEY_COLUMNS), lambda amount: currency(amount)),
                             "_ratio": parse_decimal(F.col("cost_to_charge_ratio"))})
    bad = (~F.col("provider_ccn").rlike(_DIGITS) | F.exists("_amounts", F.isnull) | F.col("_ratio").isNull()
           | parse_mdy_date(F.col("fiscal_year_begin_date")).isNull())
    checked = read.withColumn("reason", F.when(_first_missing(COST_FEED_COLUMNS), "missing").when(
        bad, "unparseable").otherwise("ok"))
    # Lines are compared by 128 bits of hash, so that no whole line has to move. An 'ok' line has
    # no nulls; the others have no hash and equal nothing.
    texts = [c for c in COST_FEED_COLUMNS if c not in [*MONEY_COLUMNS, "cost_to_charge_ratio"]]
    halves = [F.xxhash64(F.lit(seed), "file_year", *texts, "_ratio", "_amounts") for seed in (1, 2)]
    hashed = checked.withColumn("_hash", F.when(F.col("reason") == "ok", F.struct(*[h.alias(f"h{i}") for i, h in enumerate(halves)])))
    repeated = hashed.groupBy("_hash").agg(
        F.min("record_no").alias("_first"), F.count(F.lit(1)).alias("_lines")).where(F.col("_lines") > 1)
    # Stored, so that Spark knows how few they are and sends them to the lines, not the lines to them.
    folder = new_run_folder(cost.sparkSession, "repeated-lines")
    repeated.write.parquet(folder)
    repeated = cost.sparkSession.read.schema(repeated.schema).parquet(folder)
    return hashed.join(repeated, "_hash", "left").select(
        "record_no", "file_year", *COST_FEED_COLUMNS,
        F.when(F.col("record_no") > F.col("_first"), "duplicate").otherwise(F.col("reason")).alias("reason"))


def validate_wage_lines(wage: DataFrame) -> DataFrame:
    """Raw wage lines, all cells kept, with ``reason``: 'missing', 'unparseable' or 'ok'."""
    reason = F.when(_first_missing(WAGE_FEED_COLUMNS), "missing").when(
        ~F.col("naics").rlike(_DIGITS), "unparseable").otherwise("ok")
    return wage.select("record_no", "file_year", *WAGE_FEED_COLUMNS, reason.alias("reason"))


def store_checked_lines(checked: DataFrame, folder: str) -> DataFrame:
    """Write checked lines into the tables ``outcome=accepted`` and ``outcome=quarantined``
    under ``folder`` in one pass, cells and reason included, and read both back."""
    lines = checked.withColumn("outcome", F.when(F.col("reason") == "ok", "accepted").otherwise("quarantined"))
    lines.write.partitionBy("outcome").parquet(folder)
    return checked.sparkSession.read.schema(lines.schema).parquet(folder)


def feed_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every raw line of both feeds, store accepted and quarantined lines per feed,
    and return all verdicts."""
    root = new_run_folder(spark, "validation")
    cost = store_checked_lines(validate_cost_lines(read_cost_lines(spark, data_dir)), f"{root}/cost")
    wage = store_checked_lines(validate_wage_lines(read_wage_lines(spark, data_dir)), f"{root}/wage")
    verdict = ["record_no", "file_year", "reason"]
    return cost.select(F.lit("cost").alias("feed"), *verdict).unionByName(
        wage.select(F.lit("wage").alias("feed"), *verdict))


# ---- reference SQL (DuckDB) ----------------------------------------------------------------


_COST_FEED = ", ".join(COST_FEED_COLUMNS)
_WAGE_FEED = ", ".join(WAGE_FEED_COLUMNS)

EXTRACT_FEED_SUBSET_SQL = f"""
SELECT record_no, {_COST_FEED} FROM cost_reports
WHERE file_year = 2020 AND {_sql.complete(COST_FEED_COLUMNS)}"""

PARSE_CURRENCY_SQL = "SELECT record_no, " + ", ".join(
    f"{_sql.money(m)} AS {m}" for m in MONEY_COLUMNS) + " FROM cost_reports WHERE file_year = 2022"

MARKERS_TO_NULL_SQL = "SELECT record_no, " + ", ".join(
    f"CASE WHEN {c} IN {_sql.MARKERS} THEN NULL ELSE {c} END AS {c}" for c in WAGE_FEED_COLUMNS
) + " FROM wage_estimates WHERE file_year = 2022"

FISCAL_DATE_PARTS_SQL = f"""
SELECT record_no, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM (SELECT record_no, {_sql.mdy_date('fiscal_year_begin_date')} AS d FROM cost_reports WHERE file_year = 2022)"""

CLEAN_HOSPITAL_FEED_SQL = f"""
WITH {_sql.cost_clean_ctes('file_year = 2022')}
SELECT record_no, {_COST_FEED}, total_revenue, profit_margin, cost_to_revenue_ratio FROM cost_clean"""

FINANCIAL_MEASURES_SQL = f"""
WITH {_sql.cost_clean_ctes('file_year = 2022')}
SELECT record_no, total_revenue, total_revenue - total_costs AS profit, profit_margin, cost_to_revenue_ratio
FROM cost_clean"""

DISTINCT_REPORT_ROWS_SQL = f"""
WITH {_sql.cost_clean_ctes('file_year = 2022')}
SELECT min(record_no) AS record_no, count(*) AS copies FROM cost_parsed GROUP BY {_COST_FEED}"""

CLEAN_WAGE_FEED_SQL = f"""
WITH {_sql.wage_clean_ctes('file_year = 2022')}
SELECT record_no, {_WAGE_FEED}, CAST(year AS INTEGER) AS year FROM wage_clean"""

IMPUTE_WAGE_MEDIANS_SQL = f"""
WITH {_sql.wage_clean_ctes('file_year = 2022')}
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS wage_column, median({c}) AS median, count(*) - count({c}) AS filled FROM wage_numbers"
    for c in WAGE_COLUMNS)

BATCH_ROW_COUNTS_SQL = f"""
WITH {_sql.cost_clean_ctes('true', per_year=True)},
cost_sizes AS (SELECT file_year, count(*) AS raw_rows,
                      count(*) FILTER (WHERE NOT {_sql.missing(COST_FEED_COLUMNS)}) AS complete_rows
               FROM cost_reports GROUP BY file_year),
cost_kept_rows AS (SELECT file_year, count(*) AS kept_rows FROM cost_clean GROUP BY file_year),
wage_sizes AS (SELECT file_year, count(*) AS raw_rows,
                      count(*) FILTER (WHERE NOT {_sql.missing(WAGE_FEED_COLUMNS)}) AS complete_rows
               FROM wage_estimates GROUP BY file_year)
SELECT 'cost' AS feed, s.file_year, s.raw_rows, s.complete_rows, coalesce(k.kept_rows, 0) AS kept_rows
FROM cost_sizes s LEFT JOIN cost_kept_rows k USING (file_year)
UNION ALL
SELECT 'wage', file_year, raw_rows, complete_rows, complete_rows FROM wage_sizes"""

HEAD_CLEANED_ROWS_SQL = f"""
WITH {_sql.cost_clean_ctes('file_year = 2021')}, {_sql.wage_clean_ctes('file_year = 2021')}
SELECT * FROM (SELECT 'cost' AS feed, record_no FROM cost_clean ORDER BY record_no LIMIT 100)
UNION ALL
SELECT * FROM (SELECT 'wage' AS feed, record_no FROM wage_clean ORDER BY record_no LIMIT 100)"""

DEDUPE_KEEP_FIRST_SQL = f"""
WITH {_sql.cost_clean_ctes('file_year = 2022')}
SELECT state_code, county, city, min(record_no) AS record_no,
       arg_min(rural_versus_urban, record_no) AS rural_versus_urban, count(*) AS rows
FROM cost_clean GROUP BY state_code, county, city"""

COMPOSITE_KEY_LABEL_SQL = f"""
WITH {_sql.cost_clean_ctes('file_year = 2022')},
places AS (SELECT DISTINCT state_code, county, city FROM cost_clean),
labelled AS (SELECT *, state_code || '_' || county || '_' || city AS label FROM places)
SELECT state_code, county, city, label, count(*) OVER (PARTITION BY label) AS places FROM labelled"""

SURROGATE_KEYS_SQL = f"""
WITH {_sql.wage_clean_ctes('true')}
SELECT record_no, row_number() OVER (ORDER BY record_no) AS row_key FROM wage_clean"""
