"""A profile of every feed column per drop, to read before loading the drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.text import WAGE_MARKERS, is_missing
from starforge.plans import sql_parts as _sql
from starforge.plans.model import COST_FEED_COLUMNS, WAGE_FEED_COLUMNS
from starforge.sources.feeds import read_cost_lines, read_wage_lines


def profile_columns(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Per ``file_year`` and column: lines, missing cells, markers, different texts, and the
    texts that the drop before did not have (null for the first drop).

    Equal texts are counted together before anything is shuffled, so a text in most cells is
    no burden; the window sees one row per text and drop."""
    texts = lines.select("file_year", *columns).unpivot(["file_year"], columns, "column_name", "value").groupBy(
        "file_year", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    years = lines.select("file_year").distinct().withColumn(
        "year_before", F.lag("file_year").over(Window.orderBy("file_year")))
    seen = texts.withColumn("last_seen", F.lag("file_year").over(
        Window.partitionBy("column_name", "value").orderBy("file_year"))).join(F.broadcast(years), "file_year")
    missing = is_missing(F.col("value"))
    fresh = ~missing & ~F.col("last_seen").eqNullSafe(F.col("year_before"))
    return seen.groupBy("file_year", "year_before", "column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.when(F.col("value").isin(*WAGE_MARKERS), F.col("n"))), F.lit(0)).alias("markers"),
        F.count_if(~missing).alias("distinct_values"), F.count_if(fresh).alias("fresh"),
    ).select(F.col("file_year").cast("int"), "column_name", "rows", "missing", "markers", "distinct_values",
             F.when(F.col("year_before").isNotNull(), F.col("fresh")).alias("new_values"))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column profiles of both feeds."""
    cost = profile_columns(read_cost_lines(spark, data_dir), COST_FEED_COLUMNS)
    wage = profile_columns(read_wage_lines(spark, data_dir), WAGE_FEED_COLUMNS)
    return cost.select(F.lit("cost").alias("feed"), "*").unionByName(wage.select(F.lit("wage").alias("feed"), "*"))


# ---- reference SQL (DuckDB) ----------------------------------------------------------------

def _column_sql(feed: str, table: str, column: str) -> str:
    known = f"{column} IS NOT NULL AND {column} NOT IN {_sql.TOKENS}"
    return f"""
SELECT '{feed}' AS feed, CAST(t.file_year AS INTEGER) AS file_year, '{column}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE NOT ({known})) AS missing, count(*) FILTER (WHERE {column} IN {_sql.MARKERS}) AS markers,
       count(DISTINCT {column}) FILTER (WHERE {known}) AS distinct_values,
       CASE WHEN before IS NOT NULL THEN count(DISTINCT {column}) FILTER (WHERE {known} AND NOT EXISTS (
         SELECT 1 FROM {table} o WHERE o.file_year = before AND o.{column} = t.{column})) END AS new_values
FROM {table} t JOIN {feed}_years y ON y.file_year = t.file_year GROUP BY t.file_year, before"""


FEED_COLUMN_PROFILE_SQL = """
WITH cost_years AS (SELECT file_year, lag(file_year) OVER (ORDER BY file_year) AS before
                    FROM (SELECT DISTINCT file_year FROM cost_reports)),
wage_years AS (SELECT file_year, lag(file_year) OVER (ORDER BY file_year) AS before
               FROM (SELECT DISTINCT file_year FROM wage_estimates))
""" + " UNION ALL ".join([_column_sql("cost", "cost_reports", c) for c in COST_FEED_COLUMNS]
                         + [_column_sql("wage", "wage_estimates", c) for c in WAGE_FEED_COLUMNS])
