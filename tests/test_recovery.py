"""Reports on the years of the pandemic, on small rows made up for the tests."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from starforge.plans import recovery_jobs


def test_a_report_spreads_evenly_over_its_days(spark):
    day = datetime.date
    reports = spark.createDataFrame(
        [(1, day(2019, 12, 31), day(2020, 4, 1), 93.0, -93.0), (2, day(2020, 2, 29), day(2020, 2, 29), 5.0, 1.0)],
        "Provider_CCN int, begin_date date, end_date date, total_costs double, profit double")
    got = {(r["Provider_CCN"], str(r["quarter_start"])): (r["days"], round(r["total_costs"], 9), round(r["profit"], 9))
           for r in recovery_jobs.spread_over_quarters(reports).collect()}
    assert got == {(1, "2019-10-01"): (1, 1, -1), (1, "2020-01-01"): (91, 91, -91), (1, "2020-04-01"): (1, 1, -1),
                   (2, "2020-01-01"): (1, 5, 1)}


def test_accepted_findings_equal_a_ranking_by_hand(spark):
    groups = {2020: [0.001, 0.012, 0.012, 0.019, 0.04, 0.3, 0.9], 2021: [0.04, 0.5], 2022: [0.049], 2023: [0.03, 0.04, 0.05]}
    tests = spark.createDataFrame([(y, p) for y, ps in groups.items() for p in ps], "file_year int, p double")
    got = {r["_group"]: r["_limit"] for r in recovery_jobs.largest_accepted(tests, "file_year", 0.05).collect()}
    by_hand = {y: max((p for k, p in enumerate(sorted(ps), 1) if p <= 0.05 * k / len(ps)), default=None) for y, ps in groups.items()}
    assert got == {y: p for y, p in by_hand.items() if p is not None}


def test_employment_changes_in_standard_errors(spark):
    job = ("000000", "Nurses", "Alabama", "AL")
    rows = [(2019, 1, *job, 1000.0, 3.0), (2020, 2, *job, 1100.0, 4.0), (2020, 3, *job, 9.0, 4.0), (2022, 4, *job, 5.0, 1.0),
            (2023, 5, *job, 7.0, None), (2019, 6, "1", *job[1:], 10.0, 0.0), (2020, 7, "1", *job[1:], 20.0, 0.0),
            (2019, 8, None, *job[1:], 10.0, 1.0), (2020, 9, None, *job[1:], 20.0, 1.0)]
    lines = spark.createDataFrame(rows, "file_year int, record_no long, naics string, occ_title string, area_title string, "
                                        "prim_state string, tot_emp double, emp_prse double")
    found = recovery_jobs.employment_tests(lines).collect()
    assert [(r["file_year"], r["employment"], r["change"]) for r in found] == [(2020, 1100, 100)]
    assert found[0]["z"] == pytest.approx(100 / math.hypot(30, 44))
    assert found[0]["p"] == pytest.approx(math.erfc(found[0]["z"] / math.sqrt(2)))


def test_all_jobs_of_the_feed(spark, data_root):
    rows = recovery_jobs.significant_employment_changes(spark, f"{data_root}/sf0.01")
    years = rows.groupBy("file_year").agg(
        F.max(F.when(~F.col("significant"), F.abs("z"))).alias("highest_rejected"),
        F.min(F.when(F.col("significant"), F.abs("z"))).alias("lowest_accepted")).collect()
    assert years and all(r["lowest_accepted"] is None or r["highest_rejected"] is None
                         or r["lowest_accepted"] > r["highest_rejected"] for r in years)
