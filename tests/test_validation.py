"""Checked feed lines are stored whole, beside the reason they were held back."""

from __future__ import annotations

import contextlib
import io
import tempfile

from starforge.plans.feed_jobs import store_checked_lines, validate_cost_lines, validate_wage_lines
from tests.conftest import cost_lines, wage_lines


def test_stored_lines_keep_their_cells(spark):
    root = tempfile.mkdtemp(prefix="validation-")
    cost = cost_lines(spark, [{}, {"city": None}, {"total_costs": "much"}, {}])
    store_checked_lines(validate_cost_lines(cost), f"{root}/cost")
    held = spark.read.parquet(f"{root}/cost/outcome=quarantined").orderBy("record_no").collect()
    assert [(r["reason"], r["city"], r["total_costs"]) for r in held] == [
        ("missing", None, "$1,500"), ("unparseable", "DOTHAN", "much"), ("duplicate", "DOTHAN", "$1,500")]
    assert spark.read.parquet(f"{root}/cost/outcome=accepted").count() == 1

    wage = wage_lines(spark, [{"naics": "x"}, {"occ_title": None}])
    stored = store_checked_lines(validate_wage_lines(wage), f"{root}/wage").orderBy("record_no").collect()
    assert [(r["reason"], r["outcome"]) for r in stored] == [("unparseable", "quarantined"), ("missing", "quarantined")]


def test_no_lines(spark):
    root = tempfile.mkdtemp(prefix="validation-")
    assert store_checked_lines(validate_wage_lines(wage_lines(spark, [{}]).limit(0)), f"{root}/wage").count() == 0


def test_whole_lines_stay_where_they_are(spark):
    """Repeated lines are found by hash; only a list of those that repeat reaches the lines."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        validate_cost_lines(cost_lines(spark, [{}, {}, {"city": "BOAZ"}])).explain("formatted")
    assert "BroadcastHashJoin" in text.getvalue() and "SortMergeJoin" not in text.getvalue()
    assert "hashpartitioning" not in text.getvalue()
