"""Column functions on small rows, including odd text."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from starforge.functions import (
    changed_columns,
    composite_label,
    date_parts,
    is_missing,
    null_markers,
    parse_currency,
    parse_decimal,
    parse_digits,
    parse_mdy_date,
    safe_ratio,
)


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_parse_currency_forms(spark):
    cases = {
        "$1,234": 1234.0, "-$1,234.56": -1234.56, "1234": 1234.0, "$1,234.50": 1234.5,
        " 12 ": 12.0, "1e3": 1000.0, "(1,234)": None, "N/A": None, "": None, "$": None,
        "12abc": None, None: None, "$-5": -5.0, ".5": 0.5,
    }
    df = one_column(spark, list(cases)).select("v", parse_currency(F.col("v")).alias("p"))
    got = {r["v"]: r["p"] for r in df.collect()}
    assert got == cases


def test_parse_currency_strict_fails_on_bad_amount(spark):
    df = one_column(spark, ["$1", "(5)"]).select(parse_currency(F.col("v"), strict=True).alias("p"))
    with pytest.raises(Exception):
        df.collect()
    ok = one_column(spark, ["$1", None]).select(parse_currency(F.col("v"), strict=True).alias("p"))
    assert [r["p"] for r in ok.collect()] == [1.0, None]


def test_parse_decimal_rejects_non_numbers(spark):
    df = one_column(spark, ["1.5", "NaN", "Infinity", "1.5d", "0x10", "--1", "+2"])
    got = [r["p"] for r in df.select(parse_decimal(F.col("v")).alias("p")).collect()]
    assert got == [1.5, None, None, None, None, None, 2.0]


def test_mdy_dates(spark):
    cases = {
        "07/01/2022": datetime.date(2022, 7, 1), "7/1/2022": datetime.date(2022, 7, 1),
        "2022-07-01": None, "02/30/2022": None, " 7/1/2022": None, "7/1/22": None,
        "12/31/12022": None, None: None, "2/29/2020": datetime.date(2020, 2, 29),
    }
    df = one_column(spark, list(cases)).select("v", parse_mdy_date(F.col("v")).alias("d"))
    assert {r["v"]: r["d"] for r in df.collect()} == cases


def test_date_parts(spark):
    df = spark.createDataFrame([(datetime.date(2021, 11, 5),)], "d date")
    parts = date_parts(F.col("d"))
    row = df.select(*[c.alias(n) for n, c in parts.items()]).first()
    assert (row["year"], row["quarter"], row["month"], row["day"]) == (2021, 4, 11, 5)


def test_markers_and_missing_tokens(spark):
    values = ["#", "*", "**", " *", "#N/A", "NA", "na", "", None, "12"]
    df = one_column(spark, values).select("v", null_markers(F.col("v")).alias("m"),
                                          is_missing(F.col("v")).alias("miss"))
    got = {r["v"]: (r["m"], r["miss"]) for r in df.collect()}
    assert got["#"] == (None, False) and got["*"] == (None, False)
    assert got["**"] == ("**", False) and got[" *"] == (" *", False)
    assert got["#N/A"] == ("#N/A", True) and got["NA"] == ("NA", True)
    assert got["na"] == ("na", False)  # tokens compare exactly, case counts
    assert got[""] == ("", True) and got[None] == (None, True)


def test_parse_digits(spark):
    ok = one_column(spark, ["010001", "0", None]).select(parse_digits(F.col("v"), "ccn").alias("n"))
    assert [r["n"] for r in ok.collect()] == [10001, 0, None]
    bad = one_column(spark, ["01A001"]).select(parse_digits(F.col("v"), "ccn").alias("n"))
    with pytest.raises(Exception):
        bad.collect()


def test_safe_ratio_and_labels(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0), (1.0, -0.0)], "a double, b double")
    got = [r["r"] for r in df.select(safe_ratio(F.col("a"), F.col("b")).alias("r")).collect()]
    assert got == [None, None, 1.5, None]
    labels = spark.createDataFrame([("AL", "A_B", "C"), ("AL", "A", "B_C"), ("AL", None, "C")], "s string, c string, t string")
    got = [r["l"] for r in labels.select(composite_label(F.col("s"), F.col("c"), F.col("t")).alias("l")).collect()]
    assert got == ["AL_A_B_C", "AL_A_B_C", None]


def test_changed_columns_null_safe(spark):
    df = spark.createDataFrame([("a", "a", 1, 1), ("a", "b", 1, 2), (None, None, None, 1), ("a ", "a", 1, 1)],
                               "n1 string, n2 string, x1 int, x2 int")
    diff = changed_columns([("name", F.col("n1"), F.col("n2")), ("x", F.col("x1"), F.col("x2"))])
    got = [r["d"] for r in df.select(diff.alias("d")).collect()]
    assert got == [[], ["name", "x"], ["x"], ["name"]]
