"""Landed feeds stored as Parquet tables, read with a declared all-text schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.model import COST_FEED_SCHEMA, WAGE_FEED_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` under ``data_dir`` (read lazily; filters reach the scan)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_cost_lines(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Landed cost-report lines, every cell text; one drop when ``year`` is given."""
    df = spark.read.schema(COST_FEED_SCHEMA).parquet(f"{data_dir.rstrip('/')}/cost_reports.parquet")
    return df.where(F.col("file_year") == year) if year is not None else df


def read_wage_lines(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Landed wage lines, every cell text; one drop when ``year`` is given."""
    df = spark.read.schema(WAGE_FEED_SCHEMA).parquet(f"{data_dir.rstrip('/')}/wage_estimates.parquet")
    return df.where(F.col("file_year") == year) if year is not None else df
