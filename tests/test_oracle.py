"""Each job with reference SQL against DuckDB over the same tables at sf0.01."""

from __future__ import annotations

import datetime
import math

import duckdb
import pytest

from starforge.plans import dimension_jobs as dj
from starforge.plans import feed_jobs as fj
from starforge.plans import model_jobs as mj
from starforge.plans import profile_jobs as pj
from starforge.plans import recovery_jobs as rc
from starforge.plans import report_jobs as rj
from starforge.plans import trend_jobs as tj

TABLES = ["cost_reports", "wage_estimates", "hospital_info", "geographic_info", "occupational_info"]

CASES = {
    "extract_feed_subset": (fj.extract_feed_subset, fj.EXTRACT_FEED_SUBSET_SQL),
    "parse_currency": (fj.parse_currency, fj.PARSE_CURRENCY_SQL),
    "markers_to_null": (fj.markers_to_null, fj.MARKERS_TO_NULL_SQL),
    "fiscal_date_parts": (fj.fiscal_date_parts, fj.FISCAL_DATE_PARTS_SQL),
    "clean_hospital_feed": (fj.clean_hospital_feed, fj.CLEAN_HOSPITAL_FEED_SQL),
    "financial_measures": (fj.financial_measures, fj.FINANCIAL_MEASURES_SQL),
    "distinct_report_rows": (fj.distinct_report_rows, fj.DISTINCT_REPORT_ROWS_SQL),
    "clean_wage_feed": (fj.clean_wage_feed, fj.CLEAN_WAGE_FEED_SQL),
    "impute_wage_medians": (fj.impute_wage_medians, fj.IMPUTE_WAGE_MEDIANS_SQL),
    "batch_row_counts": (fj.batch_row_counts, fj.BATCH_ROW_COUNTS_SQL),
    "head_cleaned_rows": (fj.head_cleaned_rows, fj.HEAD_CLEANED_ROWS_SQL),
    "dedupe_keep_first": (fj.dedupe_keep_first, fj.DEDUPE_KEEP_FIRST_SQL),
    "composite_key_label": (fj.composite_key_label, fj.COMPOSITE_KEY_LABEL_SQL),
    "surrogate_keys": (fj.surrogate_keys, fj.SURROGATE_KEYS_SQL),
    "dim_hospital": (mj.dim_hospital, mj.DIM_HOSPITAL_SQL),
    "dim_geography": (mj.dim_geography, mj.DIM_GEOGRAPHY_SQL),
    "dim_date": (mj.dim_date, mj.DIM_DATE_SQL),
    "dim_occupation": (mj.dim_occupation, mj.DIM_OCCUPATION_SQL),
    "stage_health_care_cost": (mj.stage_health_care_cost, mj.STAGE_HEALTH_CARE_COST_SQL),
    "stage_financial": (mj.stage_financial, mj.STAGE_FINANCIAL_SQL),
    "stage_demographic": (mj.stage_demographic, mj.STAGE_DEMOGRAPHIC_SQL),
    "financial_measurement_rows": (mj.financial_measurement_rows, mj.FINANCIAL_MEASUREMENT_ROWS_SQL),
    "demographic_measurement_keys": (mj.demographic_measurement_keys, mj.DEMOGRAPHIC_MEASUREMENT_KEYS_SQL),
    "merge_date_to_financial": (mj.merge_date_to_financial, mj.MERGE_DATE_TO_FINANCIAL_SQL),
    "merge_cost_to_financial": (mj.merge_cost_to_financial, mj.MERGE_COST_TO_FINANCIAL_SQL),
    "merge_occupation_to_demographic": (mj.merge_occupation_to_demographic, mj.MERGE_OCCUPATION_TO_DEMOGRAPHIC_SQL),
    "top1_latest_date": (mj.top1_latest_date, mj.TOP1_LATEST_DATE_SQL),
    "new_keys_anti_join": (dj.new_keys_anti_join, dj.NEW_KEYS_ANTI_JOIN_SQL),
    "matched_keys_semi_join": (dj.matched_keys_semi_join, dj.MATCHED_KEYS_SEMI_JOIN_SQL),
    "lookup_first_stored_version": (dj.lookup_first_stored_version, dj.LOOKUP_FIRST_STORED_VERSION_SQL),
    "lookup_current_hospital": (dj.lookup_current_hospital, dj.LOOKUP_CURRENT_HOSPITAL_SQL),
    "lookup_occupation_versions": (dj.lookup_occupation_versions, dj.LOOKUP_OCCUPATION_VERSIONS_SQL),
    "lookup_geography_by_state": (dj.lookup_geography_by_state, dj.LOOKUP_GEOGRAPHY_BY_STATE_SQL),
    "continue_keys": (dj.continue_keys, dj.CONTINUE_KEYS_SQL),
    "max_key": (dj.max_key, dj.MAX_KEY_SQL),
    "current_dimension_snapshot": (dj.current_dimension_snapshot, dj.CURRENT_DIMENSION_SNAPSHOT_SQL),
    "changed_columns": (dj.changed_columns, dj.CHANGED_COLUMNS_SQL),
    "dimension_integrity_violations": (dj.dimension_integrity_violations, dj.DIMENSION_INTEGRITY_VIOLATIONS_SQL),
    "dimension_coverage_by_drop": (dj.dimension_coverage_by_drop, dj.DIMENSION_COVERAGE_BY_DROP_SQL),
    "amended_report_resolution": (rj.amended_report_resolution, rj.AMENDED_REPORT_RESOLUTION_SQL),
    "hospital_finance_trend_by_state": (rj.hospital_finance_trend_by_state, rj.HOSPITAL_FINANCE_TREND_BY_STATE_SQL),
    "top_hospitals_by_profit": (rj.top_hospitals_by_profit, rj.TOP_HOSPITALS_BY_PROFIT_SQL),
    "cost_change_2019_to_2021": (rj.cost_change_2019_to_2021, rj.COST_CHANGE_2019_TO_2021_SQL),
    "wage_trend_by_occupation": (rj.wage_trend_by_occupation, rj.WAGE_TREND_BY_OCCUPATION_SQL),
    "state_cost_and_wage_by_year": (rj.state_cost_and_wage_by_year, rj.STATE_COST_AND_WAGE_BY_YEAR_SQL),
    "wage_gap_by_state": (rj.wage_gap_by_state, rj.WAGE_GAP_BY_STATE_SQL),
    "report_restatements": (tj.report_restatements, tj.REPORT_RESTATEMENTS_SQL),
    "consecutive_loss_years": (tj.consecutive_loss_years, tj.CONSECUTIVE_LOSS_YEARS_SQL),
    "hospital_openings_and_closures": (tj.hospital_openings_and_closures, tj.HOSPITAL_OPENINGS_AND_CLOSURES_SQL),
    "constant_mix_wage_index": (tj.constant_mix_wage_index, tj.CONSTANT_MIX_WAGE_INDEX_SQL),
    "dashboard_report_table": (tj.dashboard_report_table, tj.DASHBOARD_REPORT_TABLE_SQL),
    "cost_wage_elasticity": (tj.cost_wage_elasticity, tj.COST_WAGE_ELASTICITY_SQL),
    "costs_by_calendar_quarter": (rc.costs_by_calendar_quarter, rc.COSTS_BY_CALENDAR_QUARTER_SQL),
    "recovery_after_pandemic": (rc.recovery_after_pandemic, rc.RECOVERY_AFTER_PANDEMIC_SQL),
    "late_drop_backfill": (dj.late_drop_backfill, dj.LATE_DROP_BACKFILL_SQL),
    "feed_column_profile": (pj.feed_column_profile, pj.FEED_COLUMN_PROFILE_SQL),
}


def normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.date()
    return value


def rows_of(records):
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, data_root, name):
    job, sql = CASES[name]
    df = job(spark, f"{data_root}/sf0.01")
    rel = duck.sql(sql)
    names = [c for c in rel.columns]
    assert sorted(c.lower() for c in df.columns) == sorted(c.lower() for c in names)
    expected = rows_of(rel.select(*[f'"{c}"' for c in df.columns]).fetchall())
    got = rows_of(df.collect())
    assert len(got) == len(expected)
    assert got == expected
