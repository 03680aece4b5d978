"""Exact distributed medians and quantiles against Spark's own and a brute force."""

from __future__ import annotations

import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.operators.quantiles import exact_median_columns, exact_medians, exact_quantiles


def brute(values):
    vals = sorted(v for v in values if v is not None)
    return statistics.median(vals) if vals else None


def test_matches_brute_force_with_hot_group(spark):
    rows = [("hot", float(i % 97)) for i in range(3000)] + [("cold", 1.0), ("cold", 4.0), ("even", 2.0),
                                                              ("even", 3.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in exact_medians(df, ["v"], ["g"], partitions=7).collect()}
    for g in ("hot", "cold", "even"):
        assert got[g] == brute([v for k, v in rows if k == g])
    assert "nulls" not in got
    wide = {r["g"]: r["v"] for r in exact_median_columns(df, ["v"], ["g"]).collect()}
    assert wide["nulls"] is None and wide["cold"] == 2.5


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-20, 20))), max_size=80))
def test_equals_spark_median(spark, rows):
    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in rows], "g int, v double")
    ours = {r["g"]: r["v"] for r in exact_median_columns(df, ["v"], ["g"]).collect()}
    theirs = {r["g"]: r["m"] for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    assert ours == theirs


def test_without_groups(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (10.0, 5.0)], "a double, b double")
    row = exact_median_columns(df, ["a", "b"]).first()
    assert (row["a"], row["b"]) == (2.0, 5.0)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-20, 20))), max_size=80))
def test_quantiles_equal_spark_percentile(spark, rows):
    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in rows], "g int, v double")
    ours = {(r["g"], r["fraction"]): r["value"]
            for r in exact_quantiles(df, ["v"], ["g"], (0.25, 0.75), partitions=3).collect()}
    theirs = {}
    for r in df.groupBy("g").agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.75))).alias("q")).collect():
        if r["q"] is not None:
            theirs[(r["g"], 0.25)], theirs[(r["g"], 0.75)] = r["q"]
    assert ours.keys() == theirs.keys()
    for key, value in theirs.items():
        assert abs(ours[key] - value) <= 1e-9 * max(1.0, abs(value))


def test_quantiles_of_hot_group_match_brute_force(spark):
    rows = [("hot", float((i * 37) % 1001)) for i in range(5000)] + [("one", 7.0), (None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["fraction"]): r["value"]
           for r in exact_quantiles(df, ["v"], ["g"], (0.1, 0.25, 0.75), partitions=9).collect()}
    for g in ("hot", "one", None):
        vals = sorted(v for k, v in rows if k == g)
        for p in (0.1, 0.25, 0.75):
            pos = p * (len(vals) - 1)
            lo, hi = vals[int(pos // 1)], vals[min(int(pos // 1) + 1, len(vals) - 1)]
            assert abs(got[(g, p)] - (lo + (hi - lo) * (pos - pos // 1))) < 1e-9
