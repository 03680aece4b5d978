"""Reports over stored dimension versions."""

from datetime import date

from starforge.plans.report_jobs import rename_history


def test_undated_version_is_not_the_first_name(spark):
    versions = spark.createDataFrame(
        [(1, 7, "LATER", None, False), (2, 7, "FIRST", date(2019, 1, 1), False), (3, 7, "FIRST", date(2020, 1, 1), True)],
        "HospitalID long, Provider_CCN int, Hospital_Name string, EffectiveDate date, IsCurrent boolean")
    row = rename_history(versions).first()
    assert (row["versions"], row["first_name"], row["current_name"], row["reverted"]) == (3, "FIRST", "FIRST", True)
