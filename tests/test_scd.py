"""Slowly changing dimension merges on hand-made batches, and their invariants."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from starforge.operators.scd import (
    current_snapshot,
    integrity_violations,
    scd0_load,
    scd1_merge,
    scd2_merge,
)
from starforge.plans.model import DATES, GEOGRAPHY, HOSPITAL, OCCUPATION, OPEN_END, WAREHOUSE_DDL

END = datetime.date.fromisoformat(OPEN_END)


def empty(spark, name):
    return spark.createDataFrame([], WAREHOUSE_DDL[name])


def frozen(spark, df):
    """Materialise a small result so later steps read fixed rows."""
    return spark.createDataFrame(df.collect(), df.schema)


def hospitals(spark, rows):
    return spark.createDataFrame(rows, "Provider_CCN int, Hospital_Name string, first_record_no long")


def run_names(spark, names, ccn=10001):
    dim = empty(spark, "HospitalInfo")
    for year, name in zip(range(2019, 2019 + len(names)), names):
        dim = frozen(spark, scd2_merge(dim, hospitals(spark, [(ccn, name, 1)]), HOSPITAL, f"{year}-12-31").dimension)
    return sorted(dim.collect(), key=lambda r: r["HospitalID"])


def test_unchanged_name_keeps_one_version(spark):
    rows = run_names(spark, ["A", "A"])
    assert [(r["HospitalID"], r["Hospital_Name"], r["IsCurrent"]) for r in rows] == [(1, "A", True)]


def test_change_closes_old_version_on_the_new_start(spark):
    rows = run_names(spark, ["A", "B"])
    assert [(r["Hospital_Name"], r["IsCurrent"]) for r in rows] == [("A", False), ("B", True)]
    assert rows[0]["ExpirationDate"] == rows[1]["EffectiveDate"] == datetime.date(2020, 12, 31)
    assert rows[1]["ExpirationDate"] == END


def test_lasting_rename_adds_one_version(spark):
    assert [r["Hospital_Name"] for r in run_names(spark, ["A", "B", "B"])] == ["A", "B"]


def test_reverted_rename_is_a_new_current_version(spark):
    rows = run_names(spark, ["A", "B", "A"])
    assert [(r["Hospital_Name"], r["IsCurrent"]) for r in rows] == [("A", False), ("B", False), ("A", True)]


def test_closed_versions_keep_their_end_date(spark):
    rows = run_names(spark, ["A", "B", "C"])
    assert rows[0]["ExpirationDate"] == datetime.date(2020, 12, 31)
    assert rows[1]["ExpirationDate"] == datetime.date(2021, 12, 31)


def test_absent_key_stays_current_and_new_keys_come_first(spark):
    dim = frozen(spark, scd2_merge(empty(spark, "HospitalInfo"),
                                   hospitals(spark, [(1, "A", 5), (2, "B", 3)]), HOSPITAL, "2019-12-31").dimension)
    assert {r["Provider_CCN"]: r["HospitalID"] for r in dim.collect()} == {2: 1, 1: 2}
    result = scd2_merge(dim, hospitals(spark, [(1, "A2", 9), (3, "C", 7)]), HOSPITAL, "2020-12-31")
    rows = {(r["Provider_CCN"], r["HospitalID"]): r for r in result.dimension.collect()}
    assert rows[(2, 1)]["IsCurrent"] is True  # absent from the batch
    assert rows[(3, 3)]["IsCurrent"] is True  # new key numbered before the changed one
    assert rows[(1, 4)]["Hospital_Name"] == "A2" and rows[(1, 2)]["IsCurrent"] is False
    report = {r["first_record_no"]: (r["change_type"], r["changed_columns"]) for r in result.report.collect()}
    assert report == {9: ("updated", ["Hospital_Name"]), 7: ("new", [])}


def test_reload_changes_nothing(spark):
    batch = hospitals(spark, [(1, "A", 1), (2, None, 2), (3, "C ", 3)])
    once = frozen(spark, scd2_merge(empty(spark, "HospitalInfo"), batch, HOSPITAL, "2019-12-31").dimension)
    twice = scd2_merge(once, batch, HOSPITAL, "2020-12-31")
    assert sorted(map(tuple, twice.dimension.collect())) == sorted(map(tuple, once.collect()))
    assert {r["change_type"] for r in twice.report.collect()} == {"matched"}


def test_occupation_change_expires_only_its_key(spark):
    rows = [(1, 0, "All Occupations", "00-0000", "Alabama", "AL", datetime.date(2019, 1, 1), END, True),
            (2, 0, "Cooks", "35-0000", "Alabama", "AL", datetime.date(2019, 1, 1), END, True)]
    stored = spark.createDataFrame(rows, WAREHOUSE_DDL["OccupationalInfo"])
    batch = spark.createDataFrame([(0, "All Occupations", "Alabama", "AL", "99-9999", 1)],
                                  "NAICS int, OccupationTitle string, AreaName string, AreaCode string, "
                                  "IndustryGroup string, first_record_no long")
    out = {r["DemographicID"]: r for r in scd2_merge(stored, batch, OCCUPATION, "2020-12-31").dimension.collect()}
    assert out[1]["IsCurrent"] is False and out[2]["IsCurrent"] is True
    assert out[3]["IndustryGroup"] == "99-9999" and out[3]["IsCurrent"] is True


def test_places_compare_on_real_columns_not_labels(spark):
    stored = spark.createDataFrame([(1, "AL", "A_B", "C", "U", datetime.date(2019, 1, 1), END, True)],
                                   WAREHOUSE_DDL["GeographicInfo"])
    batch = spark.createDataFrame([("AL", "A", "B_C", "R", 1)],
                                  "State_Code string, County string, City string, RuralVsUrban string, first_record_no long")
    out = scd2_merge(stored, batch, GEOGRAPHY, "2020-12-31").dimension.collect()
    assert len(out) == 2 and all(r["IsCurrent"] for r in out)


def test_key_without_current_row_gets_a_new_version(spark):
    stored = spark.createDataFrame([(4, 1, "A", datetime.date(2018, 1, 1), datetime.date(2018, 6, 1), False)],
                                   WAREHOUSE_DDL["HospitalInfo"])
    result = scd2_merge(stored, hospitals(spark, [(1, "A", 1)]), HOSPITAL, "2019-12-31")
    rows = sorted(result.dimension.collect(), key=lambda r: r["HospitalID"])
    assert [(r["HospitalID"], r["IsCurrent"], r["ExpirationDate"]) for r in rows] == [
        (4, False, datetime.date(2018, 6, 1)), (5, True, END)]
    assert [(r["change_type"], r["changed_columns"]) for r in result.report.collect()] == [("updated", [])]


def test_type1_overwrites_in_place_and_appends(spark):
    stored = spark.createDataFrame([(1, 2020, 9, 1, 2)], WAREHOUSE_DDL["DateDimension"])
    batch = spark.createDataFrame([(2020, 1, 1, 2, 5), (2021, 2, 4, 1, 3)],
                                  "Year int, Quarter int, Month int, Day int, first_record_no long")
    out = {r["DateID"]: tuple(r) for r in scd1_merge(stored, batch, DATES).dimension.collect()}
    assert out == {1: (1, 2020, 1, 1, 2), 2: (2, 2021, 2, 4, 1)}


def test_type0_keeps_a_non_empty_dimension(spark):
    stored = spark.createDataFrame([(7, "AL", "X", "Y", "U", datetime.date(2019, 1, 1), END, True)],
                                   WAREHOUSE_DDL["GeographicInfo"])
    batch = spark.createDataFrame([("AK", "P", "Q", "R", 1)],
                                  "State_Code string, County string, City string, RuralVsUrban string, first_record_no long")
    assert [r["GeographicID"] for r in scd0_load(stored, batch, GEOGRAPHY, "2019-12-31").collect()] == [7]
    fresh = scd0_load(empty(spark, "GeographicInfo"), batch, GEOGRAPHY, "2019-12-31").collect()
    assert [(r["GeographicID"], r["State_Code"], r["IsCurrent"]) for r in fresh] == [(1, "AK", True)]


def test_snapshot_and_integrity_checks(spark):
    d = datetime.date
    rows = [(1, 1, "A", d(2019, 1, 1), END, True), (2, 1, "B", d(2019, 6, 1), END, True),
            (3, 2, "C", d(2019, 1, 1), d(2020, 1, 1), False), (4, 2, "D", d(2020, 1, 1), END, True),
            (5, 3, "E", d(2020, 1, 1), d(2019, 1, 1), False), (6, 4, "F", d(2019, 1, 1), d(2020, 1, 1), True)]
    stored = spark.createDataFrame(rows, WAREHOUSE_DDL["HospitalInfo"])
    snap = {r["Provider_CCN"]: (r["HospitalID"], r["current_rows"]) for r in current_snapshot(stored, HOSPITAL).collect()}
    assert snap == {1: (2, 2), 2: (4, 1), 4: (6, 1)}
    found = {(r["id"], r["violation"]) for r in integrity_violations(stored, HOSPITAL).collect()}
    assert found == {(1, "multiple_current"), (2, "multiple_current"), (1, "overlap"), (2, "overlap"),
                     (5, "bad_range"), (6, "flag")}


def test_one_current_row_per_key_after_many_batches(spark):
    dim = empty(spark, "HospitalInfo")
    names = {1: ["A", "B", "A", "A"], 2: ["X", "X", "Y", "Z"], 3: [None, "N", None, None]}
    for step in range(4):
        batch = hospitals(spark, [(k, v[step], k) for k, v in names.items()])
        dim = frozen(spark, scd2_merge(dim, batch, HOSPITAL, f"{2019 + step}-12-31").dimension)
    rows = dim.collect()
    assert len({r["HospitalID"] for r in rows}) == len(rows)
    current = dim.where(F.col("IsCurrent")).groupBy("Provider_CCN").count().collect()
    assert all(r["count"] == 1 for r in current) and len(current) == 3
    assert integrity_violations(dim, HOSPITAL).count() == 0
