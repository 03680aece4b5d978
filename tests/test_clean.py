"""Cleaning and modelling of small hand-made batches."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from starforge.operators.clean import column_medians, impute_medians, keep_first
from starforge.plans import batches
from starforge.plans.model import COST_FEED_COLUMNS
from tests.conftest import cost_lines, wage_lines

# The five-line hospital batch: line 2 repeats line 1 once money is parsed, line 5 has a
# blank CBSA number, line 4 has zero revenue.
HOSPITAL_BATCH = [
    {"provider_ccn": "010001", "hospital_name": "ALPHA", "state_code": "AL", "county": "HOUSTON",
     "city": "DOTHAN", "rural_versus_urban": "U", "medicare_cbsa_number": "20020",
     "fiscal_year_begin_date": "10/01/2020", "net_income_from_service_to_patients": "$1,000",
     "net_revenue_from_medicaid": "$800", "net_revenue_from_stand_alone_chip": "$200", "total_costs": "$1,500"},
    {"provider_ccn": "010001", "hospital_name": "ALPHA", "state_code": "AL", "county": "HOUSTON",
     "city": "DOTHAN", "rural_versus_urban": "U", "medicare_cbsa_number": "20020",
     "fiscal_year_begin_date": "10/01/2020", "net_income_from_service_to_patients": "1000",
     "net_revenue_from_medicaid": "800", "net_revenue_from_stand_alone_chip": "200", "total_costs": "1500"},
    {"provider_ccn": "010002", "hospital_name": "BETA", "state_code": "AL", "county": "MARSHALL",
     "city": "BOAZ", "rural_versus_urban": "R", "medicare_cbsa_number": "99901",
     "fiscal_year_begin_date": "01/01/2020", "net_income_from_service_to_patients": "-$100",
     "net_revenue_from_medicaid": "$400", "net_revenue_from_stand_alone_chip": "$100", "total_costs": "$600"},
    {"provider_ccn": "020001", "hospital_name": "ALPHA", "state_code": "AK", "county": "ANCHORAGE",
     "city": "ANCHORAGE", "rural_versus_urban": "U", "medicare_cbsa_number": "11260",
     "fiscal_year_begin_date": "07/01/2020", "net_income_from_service_to_patients": "-$300",
     "net_revenue_from_medicaid": "$200", "net_revenue_from_stand_alone_chip": "$100", "total_costs": "$50"},
    {"provider_ccn": "030001", "hospital_name": "GAMMA", "state_code": "AZ", "county": "PIMA",
     "city": "TUCSON", "rural_versus_urban": "U", "medicare_cbsa_number": None,
     "fiscal_year_begin_date": "01/01/2020", "net_income_from_service_to_patients": "$1",
     "net_revenue_from_medicaid": "$1", "net_revenue_from_stand_alone_chip": "$1", "total_costs": "$1"},
]


def test_clean_cost_drops_incomplete_and_repeats(spark):
    clean = batches.clean_cost_lines(cost_lines(spark, HOSPITAL_BATCH))
    rows = {r["record_no"]: r for r in clean.collect()}
    assert sorted(rows) == [1, 3, 4]
    r1, r3, r4 = rows[1], rows[3], rows[4]
    assert (r1["total_revenue"], r1["total_revenue"] - r1["total_costs"], r1["profit_margin"],
            r1["cost_to_revenue_ratio"]) == (2000.0, 500.0, 0.5, 0.75)
    assert (r3["total_revenue"], r3["profit_margin"], r3["cost_to_revenue_ratio"]) == (400.0, -0.25, 1.5)
    assert (r4["total_revenue"], r4["profit_margin"], r4["cost_to_revenue_ratio"]) == (0.0, None, None)


def test_clean_cost_is_idempotent(spark):
    clean = batches.clean_cost_lines(cost_lines(spark, HOSPITAL_BATCH))
    as_text = clean.select("record_no", F.lit("f").alias("source_file"), F.lit(2020).alias("file_year"),
                           *[F.col(c).cast("string").alias(c) for c in COST_FEED_COLUMNS])
    again = batches.clean_cost_lines(as_text)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))


def test_missing_token_drops_line_even_in_unstored_column(spark):
    clean = batches.clean_cost_lines(cost_lines(spark, [{"county": "NA"}, {"fiscal_year_end_date": "#N/A"}, {}]))
    assert [r["record_no"] for r in clean.collect()] == [3]


def test_dates_deduplicated_after_parsing(spark):
    clean = batches.clean_cost_lines(cost_lines(spark, [
        {"fiscal_year_begin_date": "01/02/2020", "provider_ccn": "1"},
        {"fiscal_year_begin_date": "1/2/2020", "provider_ccn": "2"},
        {"fiscal_year_begin_date": "2020-01-02", "provider_ccn": "3"},
        {"fiscal_year_begin_date": "12/31/2019", "provider_ccn": "4"},
    ]))
    dates = batches.dim_date_rows(clean).orderBy("DateID").collect()
    assert [(d["DateID"], d["Year"], d["Month"], d["Day"]) for d in dates] == [(1, 2020, 1, 2), (2, 2019, 12, 31)]


def test_wage_median_fills_markers(spark):
    a_mean = ["10", "*", "20", "40", "#", "100"]
    lines = wage_lines(spark, [{"a_mean": v, "h_mean": "*"} for v in a_mean])
    clean = batches.clean_wage_lines(lines).orderBy("record_no").collect()
    assert [r["a_mean"] for r in clean] == [10.0, 30.0, 20.0, 40.0, 30.0, 100.0]
    assert all(r["h_mean"] is None for r in clean)  # a column of markers only stays null


def test_wage_text_other_than_markers(spark):
    lines = wage_lines(spark, [{"tot_emp": "**"}, {"tot_emp": "N/A"}, {"a_median": " *"}])
    clean = batches.clean_wage_lines(lines).orderBy("record_no").collect()
    assert [r["record_no"] for r in clean] == [1, 3]  # 'N/A' is a missing cell
    assert clean[0]["tot_emp"] is None and clean[1]["a_median"] == 10.0  # ' *' is not a marker


def test_medians_per_year_do_not_mix(spark):
    df = spark.createDataFrame([(2019, 1.0), (2019, 3.0), (2020, 10.0), (2020, None), (2020, 20.0), (2020, 30.0)],
                               "file_year int, v double")
    medians = {r["file_year"]: r["v"] for r in column_medians(df, ["v"], by=["file_year"]).collect()}
    assert medians == {2019: 2.0, 2020: 20.0}
    filled = impute_medians(df, ["v"], by=["file_year"]).where("file_year = 2020").collect()
    assert sorted(r["v"] for r in filled) == [10.0, 20.0, 20.0, 30.0]


def test_keep_first_independent_of_partitioning(spark):
    rows = [(k % 7, 1000 - k, f"name{k}") for k in range(500)]
    df = spark.createDataFrame(rows, "key int, ord int, name string")
    expected = {}
    for key, order, name in rows:
        if key not in expected or order < expected[key][0]:
            expected[key] = (order, name)
    for parts in (1, 3, 16):
        got = keep_first(df.repartition(parts), ["key"], "ord", ["name"], first_as="first", count_as="n").collect()
        assert {r["key"]: (r["first"], r["name"]) for r in got} == expected
        assert sum(r["n"] for r in got) == 500


def test_number_reading_is_compiled_by_the_jvm(spark):
    """The JVM leaves methods of more than 8,000 bytes interpreted."""
    for df in (batches.wage_lines_before_fill(wage_lines(spark, [{}])), batches.parse_cost_amounts(cost_lines(spark, [{}]))):
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            df.explain("codegen")
        assert all(int(size) < 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue()))


def test_a_drop_in_one_file_is_read_by_many_tasks(spark):
    rows = [{"tot_emp": str(i), "hospital_name": f"H{i}", "a_mean": "*" if i == 7 else str(i)} for i in range(200)]
    model = batches.transform_batch(cost_lines(spark, rows).coalesce(1), wage_lines(spark, rows).coalesce(1))
    try:
        for clean in (model.clean_cost, model.clean_wage):
            text = io.StringIO()
            with contextlib.redirect_stdout(text):
                clean.explain("formatted")
            assert "REPARTITION_BY_COL" in text.getvalue()
            assert clean.count() == 200
        assert model.clean_wage.where("record_no = 8").first()["a_mean"] == 100  # the middle of 0 to 199 without 7
    finally:
        model.release()
