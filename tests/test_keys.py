"""Dense keys against a brute-force numbering, for several partition counts."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.operators.keys import continue_keys, max_key, ordinal, ordinal_within, rank_by_number, running_total


def test_ordinal_matches_sorted_position(spark):
    values = [(i * 7919) % 1000 for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for parts in (1, 4, 13):
        got = ordinal(df.repartition(parts), ["v"], "k", partitions=parts).collect()
        assert sorted((r["v"], r["k"]) for r in got) == [(v, i + 1) for i, v in enumerate(sorted(values))]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=0, max_size=60, unique=True))
def test_ordinal_dense_for_any_input(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = sorted((r["v"], r["k"]) for r in ordinal(df, ["v"], "k", partitions=3).collect())
    assert got == [(v, i + 1) for i, v in enumerate(sorted(values))]


def test_ranks_and_running_totals_over_many_buckets(spark):
    values = [(i * 7919) % 1000 - 300 for i in range(1000)] + [1 << 62, (1 << 62) + 5]
    df = spark.createDataFrame([(v, v % 7) for v in values] + [(None, 3)], "v long, w int").repartition(9)
    ranked = sorted([-(1 << 63) if v is None else v for v in [None, *values]])
    for bits in (3, 16):
        got = {r["v"]: r["k"] for r in rank_by_number(df, ["v"], "k", bits).collect()}
        assert got == {None if v == -(1 << 63) else v: i + 1 for i, v in enumerate(ranked)}
    totals = {r["v"]: r["t"] for r in running_total(df, ["v"], F.col("w"), "t", 4).collect()}
    assert totals == {None: 0, **{v: 3 + sum(u % 7 for u in values if u < v) for v in values}}
    assert rank_by_number(df.limit(0), ["v"], "k").count() == 0
    ties = spark.createDataFrame([(1, "b"), (1, "a"), (0, "c")], "v long, s string")
    assert {r["s"]: r["k"] for r in rank_by_number(ties, ["v", "s"], "k").collect()} == {"c": 1, "a": 2, "b": 3}


def test_ordinal_descending_and_ties_stay_dense(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (3,)], "v long")
    got = ordinal(df, [F.desc("v")], "k").collect()
    assert sorted(r["k"] for r in got) == [1, 2, 3, 4]
    assert {r["v"] for r in got if r["k"] == 1} == {3}


def test_ordinal_within_groups(spark):
    rows = [("a", 3), ("b", 1), ("a", 1), ("a", 2), (None, 5), (None, 4)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {(r["g"], r["v"]): r["k"] for r in ordinal_within(df, ["g"], ["v"], "k").collect()}
    assert got == {("a", 1): 1, ("a", 2): 2, ("a", 3): 3, ("b", 1): 1, (None, 4): 1, (None, 5): 2}


def test_continue_and_max_keys(spark):
    existing = spark.createDataFrame([(5,), (9,)], "id long")
    empty = spark.createDataFrame([], "id long")
    rows = spark.createDataFrame([(30,), (10,), (20,)], "o long")
    got = {r["o"]: r["id"] for r in continue_keys(rows, existing, "id", ["o"], "id").collect()}
    assert got == {10: 10, 20: 11, 30: 12}
    assert {r["o"]: r["id"] for r in continue_keys(rows, empty, "id", ["o"], "id").collect()} == {10: 1, 20: 2, 30: 3}
    assert tuple(max_key(empty, "id").first()) == (0, 0)
    assert tuple(max_key(existing, "id").first()) == (9, 2)
