"""Yearly loads into a warehouse folder: facts on a hand-made batch, resume, history."""

from __future__ import annotations

import csv
import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F
from starforge.plans import facts, warehouse_jobs
from starforge.plans.model import  WAREHOUSE_TABLES
from starforge.plans.warehouse_load import load_batch, run_yearly_load
from starforge.sources.warehouse import Warehouse
from tests.conftest import  cost_lines, wage_lines
from tests.test_clean import HOSPITAL_BATCH


def new_warehouse(spark, partitioned=None):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=spark.conf.get("spark.checkpoint.dir").replace("file:", "")),
                     partitioned=partitioned)


@pytest.fixture(scope="module")
def small_warehouse(spark):
    wh = new_warehouse(spark)
    load_batch(wh, cost_lines(spark, HOSPITAL_BATCH), wage_lines(spark, [{}]), 2020)
    return wh


def keys(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dimensions_numbered_by_first_appearance(small_warehouse):
    h = {r["Provider_CCN"]: r["HospitalID"] for r in small_warehouse.table("HospitalInfo").collect()}
    assert h == {10001: 1, 10002: 2, 20001: 3}
    d = {(r["Month"]): r["DateID"] for r in small_warehouse.table("DateDimension").collect()}
    assert d == {10: 1, 1: 2, 7: 3}


def test_coarse_facts(small_warehouse):
    fin = small_warehouse.table("FinancialMeasurement")
    assert keys(fin, "HospitalID", "GeographicID", "Date_Key") == [
        (1, 1, 3), (1, 2, 3), (2, 1, 3), (2, 2, 3), (3, 1, 3), (3, 2, 3)]
    by_key = {(r["HospitalID"], r["GeographicID"]): r for r in fin.collect()}
    assert by_key[(3, 2)]["TotalIncome"] == 2000.0 and by_key[(2, 1)]["Profit"] == -200.0
    assert sorted(r["ID"] for r in fin.collect()) == list(range(1, 7))
    cost = small_warehouse.table("HealthCareCost")
    assert keys(cost, "HospitalID", "GeographicID", "DateID") == [(1, 1, 3), (2, 1, 3), (3, 3, 3)]


def test_hospitals_are_dealt_over_tasks_before_they_meet_their_places(small_warehouse):
    wh = small_warehouse
    hospitals = wh.spark.range(200).selectExpr("id as HospitalID", "concat('H', id) as Hospital_Name", "true as IsCurrent")
    places = wh.spark.range(50).selectExpr("id as GeographicID", "'AL' as State_Code")
    staging = wh.table("FinancialMeasurementStaging").limit(1).crossJoin(hospitals.select("Hospital_Name")).drop(
        "HospitalName", "StateCode").withColumnRenamed("Hospital_Name", "HospitalName").withColumn("StateCode", F.lit("AL"))
    fin = facts.fact_financial_coarse(staging, wh.table("DateDimension"), hospitals, places)
    rows = fin.select("ID", "HospitalID", "GeographicID", F.spark_partition_id().alias("task")).collect()
    assert sorted((r["ID"], r["HospitalID"], r["GeographicID"]) for r in rows) == [
        (50 * h + g + 1, h, g) for h in range(200) for g in range(50)]
    assert len({r["task"] for r in rows}) > 1


def test_exact_facts(small_warehouse):
    wh = small_warehouse
    h, g, d = wh.table("HospitalInfo"), wh.table("GeographicInfo"), wh.table("DateDimension")
    fin = facts.fact_financial_exact(wh.table("FinancialMeasurementStaging"), h, g, d)
    assert keys(fin, "HospitalID", "GeographicID", "Date_Key") == [(1, 1, 1), (2, 2, 2), (3, 3, 3)]
    cost = facts.fact_health_care_cost_exact(wh.table("HealthCareCostStaging"), h, g, d)
    assert keys(cost, "HospitalID", "GeographicID", "DateID") == [(1, 1, 1), (2, 2, 2), (3, 3, 3)]
    staging_total = wh.table("HealthCareCostStaging").agg(F.sum("TotalCosts")).first()[0]
    assert cost.agg(F.sum("TotalCosts")).first()[0] == staging_total


def test_exact_fact_marks_unmatched_keys(spark):
    wh = new_warehouse(spark)
    load_batch(wh, cost_lines(spark, [{}]), wage_lines(spark, [{}]), 2020)
    staging = wh.table("FinancialMeasurementStaging").withColumn("ProviderCCN", F.lit(999)).withColumn("Year", F.lit(None).cast("int"))
    out = facts.fact_financial_exact(staging, wh.table("HospitalInfo"), wh.table("GeographicInfo"), wh.table("DateDimension")).first()
    assert (out["HospitalID"], out["GeographicID"], out["Date_Key"]) == (-1, 1, -1)


def feeds(spark):
    cost = cost_lines(spark, [
        {"file_year": 2019, "hospital_name": "A", "fiscal_year_begin_date": "01/01/2019"},
        {"file_year": 2019, "provider_ccn": "020002", "state_code": "AK", "fiscal_year_begin_date": "07/01/2019"},
        {"file_year": 2020, "hospital_name": "B", "fiscal_year_begin_date": "01/01/2020"},
        {"file_year": 2020, "provider_ccn": "020002", "state_code": "AK", "rural_versus_urban": "R",
         "fiscal_year_begin_date": "07/01/2020"},
        {"file_year": 2021, "hospital_name": "A", "fiscal_year_begin_date": "01/01/2021"},
        {"file_year": 2021, "provider_ccn": "030003", "fiscal_year_begin_date": "01/01/2019"},
    ])
    wage = wage_lines(spark, [
        {"file_year": 2019, "occ_code": "11-0000"}, {"file_year": 2020, "occ_code": "99-9999"},
        {"file_year": 2021, "occ_code": "11-0000", "a_mean": "*"}, {"file_year": 2021, "occ_title": "Cooks"},
    ])
    return cost, wage


def test_a_resumed_load_and_the_one_it_is_compared_with_run_side_by_side(spark, monkeypatch):
    both_began, seen = threading.Barrier(2, timeout=60), []

    def load(wh, *args, **options):
        if wh not in seen:
            seen.append(wh)
            both_began.wait()
            wh.ensure_tables()

    monkeypatch.setattr(warehouse_jobs, "run_yearly_load", load)
    for read in ("read_cost_lines", "read_wage_lines"):
        monkeypatch.setattr(warehouse_jobs, read, lambda *args: None)
    rows = warehouse_jobs.warehouse_resume_after_stop(spark, "unused").collect()
    assert [(r["table"], r["rows"], r["matches"]) for r in rows] == [(name, 0, True) for name in WAREHOUSE_TABLES]


def test_truncate_keeps_schema_and_keys_restart(spark):
    wh = new_warehouse(spark)
    load_batch(wh, cost_lines(spark, HOSPITAL_BATCH), wage_lines(spark, [{}]), 2020)
    schema = wh.table("HospitalInfo").schema
    wh.truncate("HospitalInfo")
    assert wh.rows("HospitalInfo") == 0 and wh.table("HospitalInfo").schema == schema
    assert wh.rows("GeographicInfo") == 3
    load_batch(wh, cost_lines(spark, HOSPITAL_BATCH), wage_lines(spark, [{}]), 2020)
    assert sorted(r["HospitalID"] for r in wh.table("HospitalInfo").collect()) == [1, 2, 3]


def test_fact_history_partitions(spark):
    cost, wage = feeds(spark)
    wh = new_warehouse(spark, partitioned={"HealthCareCost": "batch_year"})
    run_yearly_load(wh, cost, wage, [2019, 2020, 2021])
    load_batch(wh, cost.where("file_year = 2020"), wage.where("file_year = 2020"), 2020)
    parts = {r["batch_year"]: (r["n"], r["lo"], r["hi"]) for r in wh.table("HealthCareCost").groupBy("batch_year").agg(
        F.count("*").alias("n"), F.min("ID").alias("lo"), F.max("ID").alias("hi")).collect()}
    assert set(parts) == {2019, 2020, 2021}
    ids = [r["ID"] for r in wh.table("HealthCareCost").collect()]
    assert len(ids) == len(set(ids))

    wh.replace_partition("HealthCareCost", wh.table("HealthCareCost").limit(0), 2020)
    wh.log_step(2021, "done")
    again = Warehouse(spark, wh.root, partitioned=wh.partitioned)
    for opened in (wh, again):
        years = [r["batch_year"] for r in opened.table("HealthCareCost").select("batch_year").distinct().collect()]
        assert sorted(years) == [2019, 2021]
    again.truncate("HealthCareCost")
    assert again.rows("HealthCareCost") == 0


def test_old_versions_can_be_dropped(spark):
    wh = new_warehouse(spark)
    row = "1L AS DateID, 2020 AS Year, 1 AS Quarter, 1 AS Month, 1 AS Day"
    wh.replace("DateDimension", spark.sql(f"SELECT {row}"))
    first = wh.location("DateDimension")
    wh.replace("DateDimension", spark.sql(f"SELECT {row} UNION ALL SELECT {row}"))
    assert wh.drop_old_versions() == [first]
    assert not os.path.exists(first.removeprefix("file:")) and wh.rows("DateDimension") == 2
    assert wh.drop_old_versions() == []
