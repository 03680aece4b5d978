"""Near vectors against a comparison of all pairs."""

import numpy as np
import pytest

from starforge.llm import near_vectors as nv

DDL = "vec_id long, embedding array<float>, label int, ids int, row string"


def all_pairs(rows, least=0.98):
    good = [(i, np.array(r[1], dtype=np.float32).astype(float)) for i, r in enumerate(rows)
            if r[1] and r[2] is not None and None not in r[1]]
    good = [(i, v / np.abs(v).max()) for i, v in good if np.isfinite(v).all() and v.any()]
    good = [(i, v / np.linalg.norm(v)) for i, v in good]
    links = {i: set() for i in range(len(rows))}
    for at, (i, v) in enumerate(good):
        for j, w in good[:at]:
            if rows[i][2] == rows[j][2] and len(v) == len(w) and v @ w >= least:
                links[i].add(j)
                links[j].add(i)
    out = []
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        least_id = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((row[0], len(links[i]), least_id, row[0] == least_id))
    return out


def made_vectors(rng, n, dim=12):
    """Crowds of near copies, chains of them, and vectors on their own."""
    rows = []
    while len(rows) < n:
        centre = rng.normal(size=dim)
        for _ in range(int(rng.choice([1, 1, 3, 40]))):
            rows.append((len(rows), (centre * rng.uniform(0.1, 9) + rng.normal(size=dim) * rng.choice([0, 0.02, 0.1])).tolist(),
                         int(rng.choice([1, 1, 2])), 0, "x"))
            if rng.random() < 0.2:
                centre = centre + rng.normal(size=dim) * 0.08
    return rows


ODD = [(5000, None, 1, 0, "x"), (5001, [], 1, 0, "x"), (5002, [0.0] * 12, 1, 0, "x"), (5003, [1.0] * 11 + [None], 1, 0, "x"),
       (5004, [1.0] * 11 + [float("nan")], 1, 0, "x"), (5005, [float("inf")] + [1.0] * 11, 1, 0, "x"),
       (5006, [1.0] * 12, None, 0, "x"), (5007, [1.0] * 12, None, 0, "x"), (5008, [3e38] * 12, 9, 0, "x"), (5009, [1e-30] * 12, 9, 0, "x"),
       (5010, [1.0, 1.0], 9, 0, "x"), (5011, [2.0, 2.0], 9, 0, "x"), (5010, [1.0, 1.0], 9, 0, "x"), (5010, [1.0, -1.0], 9, 0, "x"),
       (None, [7.0, 7.0], 3, 0, "x")]


@pytest.mark.parametrize("block_bytes, tile", [(1 << 20, 256), (12 * 8 * 7, 3)], ids=["usual", "many small intervals"])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block_bytes, tile):
    monkeypatch.setattr(nv, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(nv, "INTERVAL", 4 if tile == 3 else nv.INTERVAL)
    monkeypatch.setattr(nv, "TILE", tile)
    rows = made_vectors(np.random.default_rng(3), 700) + ODD
    found = nv.near_vectors(spark.createDataFrame(rows, DDL).repartition(5)).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found), key=key) == sorted(all_pairs(rows), key=key)


def test_an_empty_table_gives_no_rows(spark):
    assert nv.near_vectors(spark.createDataFrame([], DDL)).count() == 0


def test_a_crowd_of_copies_is_counted_without_comparing_each_pair():
    rng = np.random.default_rng(1)
    vectors = np.ones((2000, 16)) + rng.normal(size=(2000, 16)) * 1e-3
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    joined = nv.Joined(0.2, 0.98)
    links = [b for b in joined.add(np.arange(2000), nv.Tiles(vectors, np.eye(16)[:, :8]), False)]
    assert joined.n.tolist() == [1999] * 2000
    assert sum(b["other"].null_count == 0 and b.num_rows for b in links) == 1999
