"""Near copies among embeddings, found by joining intervals of an epsilon grid order.

Unit vectors whose cosine is at least ``c`` lie within ``eps = sqrt(2 - 2c)`` of each other,
and so do their projections onto a few leading principal dimensions. Vectors are sorted by
their cells in a grid of side ``eps`` over these, and cut into blocks, then intervals of
blocks. Intervals are joined from the largest down, and two are left alone as soon as their
boxes are further apart than ``eps``. What remains is compared in full by matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.links import components
from starforge.llm.tables import map_batches, staged
from starforge.operators.keys import ordinal

LEAST_COSINE = 0.98
#: Principal dimensions of the grid, and vectors that they are fitted on. Any axes give the
#: same links; good ones only spare more comparisons.
GRID, SAMPLE = 8, 4096
#: Bytes of a block of vectors, blocks in an interval, and vectors compared at once.
BLOCK_BYTES, INTERVAL, TILE = 1 << 20, 32, 256
ROW_BITS = 20
MARGIN = 1e-9
BLOCKS = "label string, dim int, ids array<long>, vectors binary, low array<double>, high array<double>"


def unit_vectors(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By length of vector: the length, the rows that have it and their vectors at length 1.

    Rows that are null or empty, are all zero, or hold nulls or values that are not finite are
    left out.
    """
    column = column.cast(pa.list_(pa.float64()))
    sizes = np.asarray(column.value_lengths().fill_null(0))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    values = column.flatten().to_numpy(zero_copy_only=False)  # a null becomes NaN
    for dim in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == dim)
        vectors = values[starts[rows][:, None] + np.arange(dim)]
        largest = np.abs(vectors).max(axis=1)
        good = np.isfinite(largest) & (largest > 0)
        vectors = vectors[good] / largest[good, None]  # so that no square overflows
        yield dim, rows[good], vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal axes for each length of vector, from at most ``SAMPLE`` of them."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    axes = {}
    for dim, _, found in unit_vectors(sample["embedding"].combine_chunks()):
        _, axis = np.linalg.eigh(np.cov(found, rowvar=False).reshape(dim, dim) if len(found) > 1 else np.eye(dim))
        axes[dim] = np.ascontiguousarray(axis[:, ::-1][:, :GRID])
    return axes


def grid_blocks(vectors: DataFrame, axes: dict[int, np.ndarray], eps: float) -> DataFrame:
    """The vectors in epsilon grid order, as numbered blocks with the boxes around them."""
    def axis(dim: int) -> np.ndarray:
        return axes.get(dim, np.eye(dim)[:, :GRID])

    def cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for dim, rows, found in unit_vectors(batch.column("embedding")):
            cell = np.floor(found @ axis(dim) / eps).astype(np.int32)
            take = pa.array(rows)
            yield pa.record_batch({
                "label": batch.column("label").take(take), "dim": pa.array(np.full(len(rows), dim, np.int32)),
                "cell": pa.array(list(cell), pa.list_(pa.int32())), "vec_id": batch.column("vec_id").take(take),
                "vector": pa.array([v.tobytes() for v in found], pa.binary())})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, held = None, [], []

        def block() -> pa.RecordBatch:
            data = b"".join(held)
            place = np.frombuffer(data).reshape(len(ids), key[1]) @ axis(key[1])
            return pa.record_batch([pa.array([v], kind) for v, kind in zip(
                (*key, ids, data, place.min(axis=0), place.max(axis=0)),
                (pa.string(), pa.int32(), pa.list_(pa.int64()), pa.binary(), *[pa.list_(pa.float64())] * 2))],
                names=["label", "dim", "ids", "vectors", "low", "high"])

        for batch in batches:
            for label, dim, vec_id, vector in zip(*(batch.column(c).to_pylist() for c in ("label", "dim", "vec_id", "vector"))):
                if ids and ((label, dim) != key or len(ids) * len(vector) >= BLOCK_BYTES):
                    yield block()
                    ids, held = [], []
                key = (label, dim)
                ids.append(vec_id)
                held.append(vector)
        if ids:
            yield block()

    cast = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding").where("label IS NOT NULL")
    units = staged(map_batches(cast, cells, "label string, dim int, cell array<int>, vec_id long, vector binary"), "unit-vectors")
    order = ["label", "dim", "cell", F.xxhash64("vec_id", "vector")]
    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = units.repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(blocks, BLOCKS)
    cut = staged(cut.withColumn("made", F.monotonically_increasing_id()), "vector-blocks")
    numbers = ordinal(cut.select("made", "label", "dim", "low", "high"), ["label", "dim", "made"], "block")
    return staged(cut.join(numbers.select("made", "block"), "made"), "numbered-blocks")


def apart(a: str, b: str):
    """Squared distance between two boxes."""
    gaps = f"zip_with(zip_with({a}.low, {b}.high, (x, y) -> x - y), zip_with({b}.low, {a}.high, (x, y) -> x - y), (x, y) -> greatest(x, y, 0D))"
    return F.expr(f"aggregate({gaps}, 0D, (total, gap) -> total + gap * gap)")


def intervals(blocks: DataFrame, level: int) -> DataFrame:
    """Runs of ``INTERVAL ** level`` blocks and the boxes around them."""
    size = INTERVAL ** level
    sides = [f(F.get(side, F.lit(i))).alias(f"{side}{i}") for side, f in (("low", F.min), ("high", F.max)) for i in range(GRID)]
    boxes = blocks.groupBy("label", "dim", F.floor(F.col("block") / size).alias("no")).agg(*sides)
    return boxes.select("label", "dim", "no", *[
        F.array_compact(F.array(*[f"{side}{i}" for i in range(GRID)])).alias(side) for side in ("low", "high")])


def near_intervals(blocks: DataFrame, count: int, eps: float) -> DataFrame:
    """Pairs of intervals (``a`` not after ``b``) that may hold near vectors: from the longest
    intervals down, only those within near pairs are looked at."""
    near = F.lit((eps + MARGIN) ** 2)
    level = max(1, math.ceil(math.log(max(count, 2), INTERVAL)) - 1)
    same = (F.col("a.label") == F.col("b.label")) & (F.col("a.dim") == F.col("b.dim")) & (F.col("a.no") <= F.col("b.no"))
    pairs = None
    while level:
        part = staged(intervals(blocks, level), "vector-intervals")
        a, b = part.alias("a"), part.alias("b")
        if pairs is None:
            found = a.join(b, same & (apart("a", "b") <= near))
        else:
            up = [F.floor(F.col(f"{side}.no") / INTERVAL) == F.col(f"up_{side}") for side in "ab"]
            found = pairs.join(a, up[0] & (F.col("a.label") == F.col("up_label")) & (F.col("a.dim") == F.col("up_dim"))).join(
                b, up[1] & same & (apart("a", "b") <= near))
        pairs = staged(found.select(F.col("a.label").alias("up_label"), F.col("a.dim").alias("up_dim"),
                                    F.col("a.no").alias("up_a"), F.col("b.no").alias("up_b")), "near-intervals")
        level -= 1
    return pairs


class Tiles:
    """Vectors in small tiles, each with the box and the ball around it."""

    def __init__(self, vectors: np.ndarray, axis: np.ndarray):
        self.vectors, place = vectors, vectors @ axis
        at = np.arange(0, len(vectors), TILE)
        self.at = np.append(at, len(vectors))
        self.low, self.high = np.minimum.reduceat(place, at), np.maximum.reduceat(place, at)
        self.centre = np.add.reduceat(vectors, at) / np.diff(self.at)[:, None]
        away = vectors - np.repeat(self.centre, np.diff(self.at), axis=0)
        self.radius = np.sqrt(np.maximum.reduceat((away * away).sum(axis=1), at))


class Joined:
    """Links of one interval of blocks, with itself and with blocks sent to it."""

    def __init__(self, eps: float, least: float):
        self.eps, self.least = eps, least
        self.own: list[Tiles] = []
        self.rows = np.zeros(0, np.int64)
        self.root = np.zeros(0, np.int64)
        self.n = np.zeros(0, np.int64)

    def add(self, rows: np.ndarray, tiles: Tiles, guest: bool) -> Iterator[pa.RecordBatch]:
        """Compare a block with all blocks held; keep it too unless it is a guest."""
        held, mine = len(self.rows), np.arange(len(rows)) + len(self.rows)
        self.rows, self.root = np.concatenate([self.rows, rows]), np.concatenate([self.root, mine])
        self.n = np.concatenate([self.n, np.zeros(len(rows), np.int64)])
        links, base = [], 0
        for other in self.own:
            links += self.compare(other, base, tiles, held)
            base += len(other.vectors)
        if guest:
            yield from self.answers(held, links)
            self.rows, self.root, self.n = self.rows[:held], self.root[:held], self.n[:held]
        else:
            links += self.compare(tiles, held, tiles, held)
            self.own.append(tiles)
            yield from self.answers(len(self.rows), links)

    def answers(self, since: int, links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Links that joined two groups, and how many links each row from ``since`` on has."""
        for a, b in links:
            yield self.batch(self.rows[a], self.rows[b], np.zeros(len(a), np.int64))
        some = np.flatnonzero(self.n[since:]) + since
        yield self.batch(self.rows[some], None, self.n[some])

    @staticmethod
    def batch(row: np.ndarray, other: np.ndarray | None, n: np.ndarray) -> pa.RecordBatch:
        other = pa.nulls(len(row), pa.int64()) if other is None else pa.array(other)
        return pa.record_batch({"row": pa.array(row), "other": other, "n": pa.array(n)})

    def compare(self, x: Tiles, x_base: int, y: Tiles, y_base: int) -> list[tuple[np.ndarray, np.ndarray]]:
        gaps = np.maximum(0, np.maximum(x.low[:, None] - y.high[None], y.low[None] - x.high[:, None]))
        links = []
        for i, j in np.argwhere((gaps * gaps).sum(axis=2) <= (self.eps + MARGIN) ** 2).tolist():
            same = x is y and i == j
            if x is y and i > j:
                continue
            a, b = np.arange(x.at[i], x.at[i + 1]) + x_base, np.arange(y.at[j], y.at[j + 1]) + y_base
            away = x.centre[i] - y.centre[j]
            if math.sqrt(away @ away) + x.radius[i] + y.radius[j] < self.eps - MARGIN:
                # Whole tiles lie within reach of each other: all pairs are links.
                self.n[a] += len(b) - same
                if not same:
                    self.n[b] += len(a)
                links += self.unite(np.concatenate([a, np.full(len(b), a[0])]), np.concatenate([np.full(len(a), b[0]), b]))
                continue
            hit = x.vectors[x.at[i]:x.at[i + 1]] @ y.vectors[y.at[j]:y.at[j + 1]].T >= self.least
            if same:
                np.fill_diagonal(hit, False)
            if hit.any():
                self.n[a] += hit.sum(axis=1)
                if not same:
                    self.n[b] += hit.sum(axis=0)
                one, other = np.nonzero(hit)
                links += self.unite(a[one], b[other])
        return links

    def unite(self, a: np.ndarray, b: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Put linked rows into one group; returns the links that were needed for it."""
        needed, root = [], self.root
        while True:
            new = root[a] != root[b]
            if not new.any():
                return needed
            a, b = a[new], b[new]
            upper, one = np.unique(np.maximum(root[a], root[b]), return_index=True)
            root[upper] = np.minimum(root[a], root[b])[one]
            needed.append((a[one], b[one]))
            while (root[root] != root).any():
                root[:] = root[root]


def interval_links(blocks: DataFrame, pairs: DataFrame, axes: dict[int, np.ndarray], eps: float, least: float) -> DataFrame:
    """Compares every pair of near intervals once. Returns ``row``, ``other``, ``n``: rows that
    are linked (enough of them to connect each group), and counts of links by row."""
    # Of two intervals one stays and the other's blocks travel; which one alternates.
    pairs = pairs.where("up_a != up_b").selectExpr(
        "if((up_a + up_b) % 2 = 0, up_a, up_b) AS host", "if((up_a + up_b) % 2 = 0, up_b, up_a) AS guest_no", "up_dim", "up_label")
    no = F.floor(F.col("block") / INTERVAL)
    own = blocks.select("label", "dim", "block", no.alias("host"), F.lit(False).alias("guest"), F.size("ids").alias("size"), "vectors")
    sent = blocks.withColumn("no", no).join(
        pairs, (F.col("no") == F.col("guest_no")) & (F.col("label") == F.col("up_label")) & (F.col("dim") == F.col("up_dim")))
    dealt = own.unionByName(sent.select("label", "dim", "block", "host", F.lit(True).alias("guest"), F.size("ids").alias("size"), "vectors"))
    dealt = dealt.repartition("label", "dim", "host").sortWithinPartitions("label", "dim", "host", "guest", "block")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, joined = None, Joined(eps, least)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                label, dim, host, guest, size, block = (row[c].as_py() for c in ("label", "dim", "host", "guest", "size", "block"))
                if (label, dim, host) != key:
                    yield from joined.answers(0, [])
                    key, joined = (label, dim, host), Joined(eps, least)
                vectors = np.frombuffer(row["vectors"].as_buffer()).reshape(size, dim)
                tiles = Tiles(vectors, axes.get(dim, np.eye(dim)[:, :GRID]))
                yield from joined.add((block << ROW_BITS) + np.arange(size), tiles, guest)
        yield from joined.answers(0, [])

    return staged(dealt.mapInArrow(work, "row long, other long, n long"), "vector-links")


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``, and group them by links.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable), ``kept`` (whether that is its own). Equal
    vectors are links too. Vectors that are null, empty or zero, or hold nulls or values that
    are not finite, and those without a label, have no links; nor have vectors of different
    lengths with each other. Rows that share a vec_id count as vectors of their own.
    """
    eps = math.sqrt(2 - 2 * least)
    vectors = vectors.select("vec_id", "embedding", "label")
    axes = principal_axes(vectors)
    blocks = grid_blocks(vectors, axes, eps)
    found = interval_links(blocks, near_intervals(blocks.drop("vectors", "ids"), blocks.count(), eps), axes, eps, least)
    counts = found.where("other IS NULL").groupBy("row").agg(F.sum("n").alias("n_links"))
    groups = components(found.where("other IS NOT NULL").selectExpr("row AS a", "other AS b")).withColumnRenamed("node", "row")
    members = blocks.select("block", F.posexplode("ids").alias("i", "vec_id")).select(
        (F.shiftleft("block", ROW_BITS) + F.col("i")).alias("row"), "vec_id")
    linked = staged(members.join(groups, "row").join(counts, "row"), "linked-vectors")
    smallest = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = linked.join(smallest, "component").select("vec_id", "n_links", "component_id")
    # Everything else is alone: as many rows of each vec_id as have no links.
    rows = vectors.groupBy("vec_id").agg(F.count("*").alias("rows"))
    used = linked.groupBy(F.col("vec_id").alias("used_id")).agg(F.count("*").alias("used"))
    alone = rows.join(used, F.col("vec_id").eqNullSafe(F.col("used_id")), "left").select(
        F.explode(F.array_repeat("vec_id", (F.col("rows") - F.coalesce("used", F.lit(0))).cast("int"))).alias("vec_id"))
    return linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
                              ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among the table ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
