"""A Merkle manifest of documents: which rows still are what was published.

Each document is a leaf. The leaves of a language, in the order of ``doc_id``, form a binary
tree, and the roots of the languages form a last one whose root stands for the whole table.
Trees are stored as node rows that link upwards. A row leads ``HOP`` levels up and carries
the siblings on that way, so a recursive query reaches the root of 10**12 documents in four
joins. Only the nodes above the lowest rows are joined: one for every 4096 documents.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.tables import staged
from starforge.operators.keys import ordinal

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
HOP = 12
#: The tree over the roots of all languages; languages are numbered from 1.
TOP = 0
NODE = """tree long, level int, pos long, doc_id long, digest binary, claimed binary, siblings array<binary>,
          up_tree long, up_level int, up_pos long, up_digest binary"""
#: A node's number tells on which side each sibling on its way stands.
FOLD = """aggregate(transform(n.siblings, (s, i) -> struct(lower(hex(s)) AS digest, shiftright(n.pos, i) % 2 = 1 AS first)), {low},
                    (low, s) -> sha2(if(s.first, concat(s.digest, low), concat(low, s.digest)), 256))"""
MET = "array_join(transform(n.siblings, s -> lower(hex(s))), '')"
#: Up from every leaf at once: fold the digest that was claimed, and append the siblings met.
CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
  SELECT n.tree, n.doc_id, n.digest, {FOLD.format(low="lower(hex(n.claimed))")} AS folded,
         unhex({MET}) AS proof, n.up_tree, n.up_level, n.up_pos
  FROM {{leaves}} n
  UNION ALL
  SELECT c.tree, c.doc_id, c.digest, {FOLD.format(low="c.folded")},
         concat(c.proof, unhex({MET})), n.up_tree, n.up_level, n.up_pos
  FROM climb c JOIN {{nodes}} n ON c.up_tree = n.tree AND c.up_level = n.level AND c.up_pos = n.pos
)
SELECT tree, doc_id, lower(hex(digest)) AS leaf, folded AS folded_root, sha2(lower(hex(proof)), 256) AS proof_sha256
FROM climb WHERE up_tree IS NULL
"""


def record_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 of a row: ``-`` for each null, else the value's byte count, a colon and the value."""
    parts = []
    for name in FIELDS:
        value = columns[name].cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def parent(nodes: list[bytes]) -> bytes:
    return hashlib.sha256("".join(node.hex() for node in nodes).encode()).digest()


def hops(nodes: DataFrame, level: int) -> DataFrame:
    """Node rows for one stored level of all trees; ``size`` counts the tree's nodes on it."""
    def linked(table: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        tree, size, first = table["tree"][0].as_py(), table["size"][0].as_py(), table["pos"][0].as_py()
        row = table["digest"].to_pylist()
        ways, step = [[] for _ in row], 0
        while step < HOP and size > 1:
            row.append(b"")  # beside a last node that has no sibling
            for i, way in enumerate(ways):
                way.append(row[i >> step ^ 1])
            row.pop()
            row = [parent(row[i:i + 2]) for i in range(0, len(row), 2)]
            size, step = (size + 1) // 2, step + 1
        if size > 1:
            up = (tree, level + 1, first >> HOP)
        else:
            up = (None, None, None) if tree == TOP else (TOP, 0, tree - 1)
        same = {"level": level, "up_tree": up[0], "up_level": up[1], "up_pos": up[2], "up_digest": row[0]}
        columns = {name: pa.array([value] * len(ways), NODE_SCHEMA.field(name).type) for name, value in same.items()}
        columns["siblings"] = pa.array(ways, pa.list_(pa.binary()))
        return pa.table([columns[name] if name in columns else table[name] for name in NODE_SCHEMA.names], schema=NODE_SCHEMA)

    return nodes.withColumn("block", F.shiftright("pos", HOP)).groupBy("tree", "block").applyInArrow(linked, NODE)


NODE_SCHEMA = pa.schema([
    ("tree", pa.int64()), ("level", pa.int32()), ("pos", pa.int64()), ("doc_id", pa.int64()), ("digest", pa.binary()),
    ("claimed", pa.binary()), ("siblings", pa.list_(pa.binary())),
    ("up_tree", pa.int64()), ("up_level", pa.int32()), ("up_pos", pa.int64()), ("up_digest", pa.binary())])


def build_levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels of node rows from ``leaves`` (tree, pos, size, doc_id, digest, claimed)
    on, and the tops of their trees: ``up_tree``, ``up_pos``, ``up_digest``."""
    levels, nodes, tops = [], leaves, None
    inner_nodes = [F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("claimed")]
    while True:
        rows = staged(hops(nodes, len(levels)), "manifest-level")
        levels.append(rows)
        # Of the rows that lead to one node, the leftmost speaks for all.
        reached = rows.where(f"pos = shiftleft(shiftright(pos, {HOP}), {HOP})")
        top = reached.where(f"coalesce(up_tree, {TOP - 1}) != tree").select("up_tree", "up_pos", "up_digest")
        tops = top if tops is None else tops.unionByName(top)
        inner = reached.where("up_tree = tree")
        if inner.isEmpty():
            break
        sizes = inner.groupBy("tree").agg(F.count("*").alias("size"))
        nodes = inner.select("tree", F.col("up_pos").alias("pos"), F.col("up_digest").alias("digest"), *inner_nodes).join(sizes, "tree")
    return levels, tops


def audited(docs: DataFrame, claims: dict[str, Column] | None = None) -> DataFrame:
    """Publish a manifest of ``docs`` and check against it what a copy claims of each row.

    ``claims`` gives, by column name, what the copy holds instead of the row's own value.
    Returns one row per document: ``doc_id``, ``leaf``, ``subroot`` (of its language),
    ``root``, ``proof_sha256`` (of the siblings from leaf to root), ``folded_root``, which the
    claimed row leads to, and ``verified``: whether that is the root.

    Nulls are values of their own in every column, and a null language comes first. Rows that
    share a ``doc_id`` are ordered by digest; wholly equal ones each have a leaf, in any
    order. An empty table gives no rows.
    """
    spark = docs.sparkSession
    own = {name: F.col(name) for name in FIELDS}
    rows = staged(docs.select(F.col("doc_id").cast("long"), "lang", F.unhex(record_digest(own)).alias("digest"),
                              F.unhex(record_digest(own | (claims or {}))).alias("claimed")), "manifest-rows")
    rows = ordinal(rows, ["lang", "doc_id", "digest", "claimed"], "leaf_no")
    languages = rows.groupBy("lang").agg(F.min("leaf_no").alias("first"), F.count("*").alias("size"))
    trees = staged(ordinal(languages, ["lang"], "tree").withColumnRenamed("lang", "tree_lang"), "manifest-trees")
    leaves = rows.join(trees, F.col("lang").eqNullSafe(F.col("tree_lang"))).select(
        "tree", (F.col("leaf_no") - F.col("first")).alias("pos"), "size", "doc_id", "digest", "claimed")
    levels, tops = build_levels(leaves)
    subroots = staged(tops.select((F.col("up_pos") + 1).alias("tree"), "up_digest"), "manifest-subroots")
    upper, root = build_levels(subroots.select(
        F.lit(TOP).cast("long").alias("tree"), (F.col("tree") - 1).alias("pos"), F.lit(None).cast("long").alias("doc_id"),
        F.col("up_digest").alias("digest"), F.lit(None).cast("binary").alias("claimed")).crossJoin(subroots.agg(F.count("*").alias("size"))))
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        climbed = staged(spark.sql(CLIMB_SQL, leaves=levels[0], nodes=reduce(DataFrame.unionByName, levels[1:] + upper)), "manifest-climb")
    finally:
        spark.conf.set(limit, before)
    digest = F.lower(F.hex("up_digest"))
    return (climbed.join(subroots.select("tree", digest.alias("subroot")), "tree")
            .crossJoin(F.broadcast(root.select(digest.alias("root"))))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
