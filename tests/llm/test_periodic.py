"""Periodic runs against a search that tries every start and period."""

import hashlib
import random
from fractions import Fraction

from starforge.llm.periodic import periodic_runs, run_report

DDL = "doc_id long, text string, runs int, start string"


def plain_runs(words):
    found = {}
    for p in range(1, len(words) // 4 + 1):
        s = 0
        while s + p < len(words):
            e = s
            while e + p < len(words) and words[e] == words[e + p]:
                e += 1
            if e + p - s >= max(6, 4 * p):
                found.setdefault((s, e + p), p)
            s = e + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_texts():
    """Texts over few words, so that runs nest, touch and overlap; made up for the test."""
    rng = random.Random(7)
    for i in range(400):
        words = []
        while len(words) < rng.choice([0, 5, 30, 120]):
            part = [rng.choice("abcé") for _ in range(rng.randint(1, 7))]
            words += part * rng.choice([1, 1, 2, 4, 5, 9]) + part[:rng.randint(0, len(part))]
        yield rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_equal_those_of_a_search_over_all_periods(spark):
    long = ("once " + "upon a time there " * 5000 + "was").split()
    texts = [*made_texts(), None, "", "  \n", "a a a a a", "a a a a a a", "A a A a A a A a", "x y " * 8, " ".join(long), "b " * 3000]
    docs = spark.createDataFrame([(i, t, 1, "z") for i, t in enumerate(texts)] + [(None, "c " * 9, 0, None)] * 2, DDL)
    found = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        if len(words) > 5000:
            runs = [(1, 20000, 4)]
        elif len(words) == 3000:
            runs = [(0, 3000, 1)]
        else:
            runs = plain_runs(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs, text
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert found[i]["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)


def test_report_names_the_run_that_repeats_most(spark):
    texts = ["a b " * 4 + "x " + "c " * 7 + "y " + "d " * 7, "no run here", None]
    rows = run_report(spark.createDataFrame([(i, t, 1, "z") for i, t in enumerate(texts)], DDL)).collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(rows[0]) == (0, 3, 9, 7, 1, int(1000 * Fraction(7, 1)), sha("0,8,2\n9,7,1\n17,7,1\n"), sha("a b x c y d"))
    assert tuple(rows[1]) == (1, 0, None, None, None, None, sha(""), sha("no run here"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert run_report(spark.createDataFrame([], DDL)).count() == 0
