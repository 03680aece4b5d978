"""Yearly drops of several files, a restart, and a late drop."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starforge.plans import batches
from starforge.streaming.drops import append_staging_stream, land_drop, upsert_dimension_stream
from tests.conftest import cost_lines, wage_lines


def wage_drop(spark, year):
    return wage_lines(spark, [{"occ_title": f"job {i}", "record_no": year * 100 + i} for i in range(9)], year).repartition(3)


def test_every_file_of_a_drop_is_staged_once(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "sink")
    land_drop(wage_drop(spark, 2020), landing, 2020)
    assert append_staging_stream(spark, landing, root).count() == 9
    land_drop(wage_drop(spark, 2021), landing, 2021)
    land_drop(wage_drop(spark, 2019), landing, 2019)
    staged = append_staging_stream(spark, landing, root)
    assert sorted(r["record_no"] for r in staged.collect()) == [y * 100 + i for y in (2019, 2020, 2021) for i in range(9)]


def test_a_drop_is_read_once(spark, tmp_path, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(number):
        seen.add(1)
        return True

    before_fill = batches.wage_lines_before_fill
    monkeypatch.setattr(batches, "wage_lines_before_fill", lambda lines: before_fill(lines).where(counted("record_no")))
    land_drop(wage_drop(spark, 2020), str(tmp_path / "landing"), 2020)
    assert append_staging_stream(spark, str(tmp_path / "landing"), str(tmp_path / "sink")).count() == 9
    assert seen.value == 9


def test_dimension_takes_whole_drops_and_refuses_a_late_one(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "sink")
    drop = lambda year, n: cost_lines(spark, [{"provider_ccn": f"01{i:04d}"} for i in range(n)], year).repartition(3)
    land_drop(drop(2020, 5), landing, 2020)
    assert upsert_dimension_stream(spark, landing, root).count() == 5
    land_drop(drop(2021, 8), landing, 2021)
    assert upsert_dimension_stream(spark, landing, root).count() == 8
    land_drop(drop(2019, 2), landing, 2019)
    with pytest.raises(StreamingQueryException, match="landed after"):
        upsert_dimension_stream(spark, landing, root)
