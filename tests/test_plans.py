"""Physical plans: pushdown and pruning at the scan, no Python rows, no cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from starforge.plans import dimension_jobs, feed_jobs, model_jobs, report_jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [
    feed_jobs.clean_hospital_feed, feed_jobs.clean_wage_feed, feed_jobs.distinct_report_rows,
    feed_jobs.batch_row_counts, model_jobs.merge_occupation_to_demographic,
    model_jobs.merge_cost_to_financial, dimension_jobs.lookup_geography_by_state,
    dimension_jobs.matched_keys_semi_join, report_jobs.hospital_finance_trend_by_state,
    report_jobs.top_hospitals_by_profit, report_jobs.amended_report_resolution,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_rows_or_cartesian_products(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in text, bad


def test_batch_filter_and_columns_reach_the_scan(spark, data_root):
    text = plan_text(feed_jobs.parse_currency(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(file_year), EqualTo(file_year,2022)]" in text
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "medicaid_charges" in read_schema and "hospital_name" not in read_schema


def test_top_k_is_cut_before_the_shuffle(spark, data_root):
    text = plan_text(report_jobs.top_hospitals_by_profit(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text
