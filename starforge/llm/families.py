"""Exact links within large families of texts that have much in common."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import mix

#: A family is dealt into blocks of so many shingles, but into no more than MOST_BLOCKS
#: unless a block would exceed LARGEST_BLOCK: each text travels once per block.
BLOCK, MOST_BLOCKS, LARGEST_BLOCK = 1 << 15, 16, 1 << 21


class Overlaps:
    """Which members have which shingles. Shingles of the same members count as one, weighted."""

    def __init__(self, shingle: np.ndarray, member: np.ndarray, n: int) -> None:
        order = np.argsort(shingle, kind="stable")
        shingle, member = shingle[order], member[order]
        start = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
        size = np.diff(np.append(start, len(shingle)))
        _, one, self.weight = np.unique(np.add.reduceat(mix(member.astype(np.uint64) + np.uint64(1)), start), return_index=True, return_counts=True)
        use = size[one] > 1
        one, self.weight = one[use], self.weight[use]
        self.group = np.repeat(np.arange(len(one)), size[one])
        self.member = member[np.arange(len(self.group)) + np.repeat(start[one] - np.cumsum(size[one]) + size[one], size[one])]
        by_member = np.argsort(self.member, kind="stable")
        self.groups_of = np.split(self.group[by_member], np.searchsorted(self.member[by_member], np.arange(1, n)))

    def with_each(self, asking: np.ndarray, among: np.ndarray):
        """For each asking member: the number of shingles it shares with every member that
        ``among`` marks, and 0 for the others."""
        use = among[self.member]
        member, ends = self.member[use], np.searchsorted(self.group[use], np.arange(len(self.weight) + 1))
        for one in asking.tolist():
            groups = self.groups_of[one]
            if len(groups):
                sharing = np.concatenate([member[a:b] for a, b in zip(ends[groups].tolist(), ends[groups + 1].tolist())])
                yield one, np.bincount(sharing, np.repeat(self.weight[groups], ends[groups + 1] - ends[groups]), len(among))


def links_between(component: np.ndarray, shingles: list[np.ndarray], right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the members' components as all links between them would.

    With members on both sides (``right``), only pairs across the sides are looked at.
    Members of the largest component are not compared with each other.
    """
    n, size = len(component), np.array([*map(len, shingles)])
    overlaps = Overlaps(np.concatenate(shingles), np.repeat(np.arange(n), size), n)
    _, component, count = np.unique(component, return_inverse=True, return_counts=True)
    main = component == count.argmax()
    sides = [(~right & ~main, right), (right & ~main, ~right & main)] if right.any() else [(~main, ~right)]
    parent, links = list(range(len(count))), []

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for asking, among in sides:
        for one, both in overlaps.with_each(np.flatnonzero(asking), among):
            near = np.flatnonzero((100 * both >= percent * (size[one] + size - both)) & (component != component[one]))
            near = near[np.unique(component[near], return_index=True)[1]]
            for other in near.tolist():
                a, b = top(int(component[one])), top(int(component[other]))
                if a != b:
                    parent[a] = b
                    links.append((one, other))
    return links


def family_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between components of a family, enough to join all that are linked.

    ``members`` has ``family``, ``component``, ``node`` and ``n_shingles``; ``sets`` has the
    distinct ``shingles`` of each ``node``. Every two members of different components are
    compared, on whole sets: each two blocks of a family meet in a task of their own, and
    sets join their members by node, so no task holds a large family.
    """
    total = members.groupBy("family").agg(F.sum("n_shingles").alias("total"))
    blocks = total.selectExpr("family", f"cast(greatest(least(ceil(total / {BLOCK}), {MOST_BLOCKS}), ceil(total / {LARGEST_BLOCK})) as int) as blocks")
    dealt = members.join(blocks, "family").withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    # One block meets itself; of several, each meets itself and all others.
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "component", "node").join(sets, "node")

    def compare(table: pa.Table) -> pa.Table:
        node, component, own, high = (table[c].to_numpy() for c in ("node", "component", "own", "high"))
        shingles = [s.values.to_numpy() for s in table["shingles"]]
        right = (own == high) & (table["low"].to_numpy() != high)
        links = np.array(links_between(component, shingles, right, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(node[links[:, 0]]), "b": pa.array(node[links[:, 1]])})

    return dealt.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")
