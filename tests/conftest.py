"""Shared fixtures: one local Spark session and builders of small feed batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from starforge.plans.model import COST_FEED_COLUMNS, COST_FEED_SCHEMA, WAGE_FEED_COLUMNS, WAGE_FEED_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="starforge-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


COST_DEFAULTS = {
    "provider_ccn": "010001", "hospital_name": "ALPHA", "state_code": "AL", "county": "HOUSTON",
    "city": "DOTHAN", "rural_versus_urban": "U", "medicare_cbsa_number": "20020",
    "medicaid_charges": "$100", "stand_alone_chip_charges": "$10", "total_costs": "$1,500",
    "cost_to_charge_ratio": "0.25", "net_income": "$5", "net_revenue_from_medicaid": "$800",
    "net_revenue_from_stand_alone_chip": "$200", "net_income_from_service_to_patients": "$1,000",
    "total_other_expenses": "$3", "fiscal_year_begin_date": "10/01/2020",
    "fiscal_year_end_date": "09/30/2021",
}

WAGE_DEFAULTS = {
    "area_title": "Alabama", "area_type": "2", "prim_state": "AL", "naics": "000000",
    "naics_title": "Cross-industry", "own_code": "1235", "occ_code": "11-0000",
    "occ_title": "All Occupations", "tot_emp": "100", "emp_prse": "1.5",
    **{c: "10" for c in ["h_mean", "a_mean", "h_pct10", "h_pct25", "h_median", "h_pct75", "h_pct90",
                         "a_pct10", "a_pct25", "a_median", "a_pct75", "a_pct90"]},
}


def cost_lines(spark, rows: list[dict], year: int = 2020):
    """Raw cost lines: each dict overrides the defaults; record_no from its position
    unless given."""
    out = []
    for i, row in enumerate(rows, start=1):
        full = {**COST_DEFAULTS, **row}
        out.append((full.get("record_no", i), f"cost_report_{year}.csv", full.get("file_year", year),
                    *[full[c] for c in COST_FEED_COLUMNS]))
    return spark.createDataFrame(out, COST_FEED_SCHEMA)


def wage_lines(spark, rows: list[dict], year: int = 2020):
    """Raw wage lines: each dict overrides the defaults."""
    out = []
    for i, row in enumerate(rows, start=1):
        full = {**WAGE_DEFAULTS, **row}
        out.append((full.get("record_no", i), f"wage_estimates_{year}.xlsx", full.get("file_year", year),
                    *[full[c] for c in WAGE_FEED_COLUMNS]))
    return spark.createDataFrame(out, WAGE_FEED_SCHEMA)
