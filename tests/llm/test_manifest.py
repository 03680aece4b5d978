"""The Merkle manifest against a plain recursive one."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starforge.llm import manifest

DDL = "doc_id long, text string, lang string, source string, n_chars long, tree string, leaf long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def record(row, n_chars):
    fields = [row[0], row[3], row[2], n_chars, row[1]]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def levels(nodes):
    out = [nodes]
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        out.append(nodes)
    return out


def path(tree, i):
    """Siblings of leaf ``i`` and on which side they stand, from the bottom up."""
    for row in tree[:-1]:
        other = row[i ^ 1] if i ^ 1 < len(row) else ""
        yield (other, "") if i & 1 else ("", other)
        i >>= 1


def expected(rows, claim):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {v: sorted((r for r in rows if r[2] == v), key=lambda r: (r[0] is not None, r[0] or 0, record(r, r[4])))
             for v in langs}
    built = {v: levels([record(r, r[4]) for r in trees[v]]) for v in langs}
    top = levels([built[v][-1][0] for v in langs])
    for at, v in enumerate(langs):
        for i, r in enumerate(trees[v]):
            way = [*path(built[v], i), *path(top, at)]
            folded = record(r, claim(r))
            for before, after in way:
                folded = sha(before + folded + after)
            yield (r[0], record(r, r[4]), built[v][-1][0], top[-1][0], sha("".join(b + a for b, a in way)),
                   folded, folded == top[-1][0])


def rows_of(n, lang):
    return [(i * 3, f"text {i} é" * (i % 4), lang, None if i % 5 == 0 else "web", i if i % 6 else None, "x", i) for i in range(n)]


@pytest.mark.parametrize("rows", [
    [],
    rows_of(1, "en"),
    rows_of(257, "en"),
    rows_of(700, "de") + rows_of(1, "é") + rows_of(256, None) + rows_of(3, "") + [(None, None, None, None, None, None, None)]
    + [(9, "twin", "de", "a", 4, "x", 0)] * 3,
], ids=["empty", "one", "one language", "odd rows"])
def test_every_leaf_folds_to_the_root_of_a_plain_tree(spark, monkeypatch, rows):
    monkeypatch.setattr(manifest, "HOP", 4)  # so that these few rows need several levels
    docs = spark.createDataFrame(rows, DDL)
    found = manifest.audited(docs.repartition(5), {"n_chars": F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))})
    want = expected(rows, lambda r: r[4] + 1 if r[4] is not None and r[0] is not None and r[0] % 2 == 0 else r[4])
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(want, key=key)
