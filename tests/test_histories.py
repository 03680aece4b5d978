"""Histories and facts after late and replaced drops, against drops applied in year order."""

from __future__ import annotations

from itertools import permutations

import pytest
from pyspark.sql import functions as F
from starforge.plans.histories import (
    all_versions,
    apply_drop,
    apply_feed_drop,
    facts_with_versions,
    open_histories,
    rekey_facts,
    replace_cost_drop,
    store_facts,
)
from starforge.plans.model import GEOGRAPHY, HOSPITAL
from starforge.session import new_run_folder
from tests.conftest import cost_lines, wage_lines

SPECS = (HOSPITAL, GEOGRAPHY)


def named(spark, year, names):
    """A drop with one line per provider; its place turns rural when the name says so."""
    return cost_lines(spark, [
        {"provider_ccn": f"0{ccn}", "hospital_name": name, "city": f"C{ccn}", "rural_versus_urban": "R" if name == "B" else "U",
         "record_no": year * 100 + i} for i, (ccn, name) in enumerate(names.items())], year)


DROPS = {2019: {10001: "A", 10002: "X"}, 2020: {10001: "B", 10003: "N"}, 2021: {10001: "A", 10002: "B"}}


@pytest.mark.parametrize("order", list(permutations(DROPS))[1:])
def test_the_order_of_drops_does_not_matter(spark, order):
    wh = open_histories(spark, new_run_folder(spark, "histories"), SPECS)
    for year in order:
        apply_feed_drop(wh, "cost", year, named(spark, year, DROPS[year]))
    hospitals = sorted((r["key_1"], str(r["effective_date"])[:4], r["value"], str(r["expiration_date"])[:4], r["is_current"])
                       for r in all_versions(wh, SPECS).where("table = 'HospitalInfo'").collect())
    assert hospitals == [("10001", "2019", "A", "2020", False), ("10001", "2020", "B", "2021", False), ("10001", "2021", "A", "9999", True),
                         ("10002", "2019", "X", "2021", False), ("10002", "2021", "B", "9999", True), ("10003", "2020", "N", "9999", True)]
    ids = [r["HospitalID"] for r in wh.table("HospitalInfo").collect()]
    assert len(set(ids)) == len(ids)


def test_facts_of_other_years_follow_a_late_drop(spark):
    wh = open_histories(spark, new_run_folder(spark, "histories"), SPECS)
    for year in (2019, 2021):
        apply_feed_drop(wh, "cost", year, named(spark, year, {10001: "A"}))
        store_facts(wh, year, named(spark, year, {10001: "A"}))
    assert [str(r["hospital_since"]) for r in facts_with_versions(wh).collect()] == ["2019-12-31"] * 2
    assert replace_cost_drop(wh, 2020, named(spark, 2020, {10001: "B"})) == [2021]
    assert rekey_facts(wh) == []
    since = {r["file_year"]: str(r["hospital_since"]) for r in facts_with_versions(wh).collect()}
    assert since == {2019: "2019-12-31", 2020: "2020-12-31", 2021: "2021-12-31"}


def test_occupations_take_late_drops_too(spark):
    wh = open_histories(spark, new_run_folder(spark, "histories"))
    for year, group in ((2020, "11-0000"), (2021, "11-0000"), (2019, "99-0000")):
        apply_feed_drop(wh, "wage", year, wage_lines(spark, [{"occ_code": group}]).withColumn("file_year", F.lit(year)))
    rows = all_versions(wh).where("table = 'OccupationalInfo'").collect()
    assert sorted((str(r["effective_date"])[:4], r["value"], r["is_current"]) for r in rows) == [
        ("2019", "99-0000", False), ("2020", "11-0000", True)]


def test_a_drop_is_read_once(spark):
    """However often the merge needs the drop's rows, they are computed a single time."""
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        computed.add(1)
        return name

    wh = open_histories(spark, new_run_folder(spark, "read-once"), (HOSPITAL,))
    rows = spark.createDataFrame([(1, "ALPHA", 1), (2, "BETA", 2)], "Provider_CCN int, Hospital_Name string, first_record_no long")
    apply_drop(wh, HOSPITAL, 2020, rows.withColumn("Hospital_Name", counted("Hospital_Name")))
    assert computed.value == 2
    assert {r["Hospital_Name"] for r in wh.table(HOSPITAL.name).collect()} == {"ALPHA", "BETA"}
