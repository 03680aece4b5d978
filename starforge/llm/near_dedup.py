"""Near duplicates: MinHash with tensored banding, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.families import family_links
from starforge.llm.links import components
from starforge.llm.tables import id_and_text, keep_rows, map_batches, read_documents, same_row, staged, text_blocks, with_text_key
from starforge.llm.words import LOWER, gram_hashes, mix, word_bounds, word_hashes

SHINGLE = 5
#: Two documents are linked from this percentage of shared shingles on.
PERCENT = 75
#: Each of the two collections has so many pieces of three minhashes. A table's key is a pair
#: of pieces, one from each, so 40 pieces serve 400 tables of six minhashes. Documents of
#: similarity s share no table with a chance below 2 * (1 - s**3) ** 20: 4 in 100,000 at 0.75.
PIECES, PIECE_HASHES = 20, 3
SEEDS = mix(np.arange(1, 2 * PIECES * PIECE_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For blocks of texts: first row, number of texts, and text and hash of each distinct
    shingle, text by text. A text of fewer than five words has all of them as one shingle."""
    for first, raw, offsets in text_blocks(column):
        data, n = LOWER[raw], len(offsets) - 1
        starts, ends = word_bounds(data, offsets)
        owner = np.searchsorted(offsets, starts, side="right") - 1
        words = word_hashes(data, starts, ends)
        grams = gram_hashes(words, SHINGLE)
        inside = owner[:len(grams)] == owner[SHINGLE - 1:] if len(grams) else np.zeros(0, bool)
        text, shingle = owner[:len(grams)][inside], grams[inside]
        count = np.bincount(owner, minlength=n)
        short = np.flatnonzero((count > 0) & (count < SHINGLE))
        if len(short):
            at = np.searchsorted(owner, short)
            whole = [gram_hashes(words[a:a + count[i]], count[i])[0] + np.uint64(count[i]) for i, a in zip(short, at)]
            text, shingle = np.concatenate([text, short]), np.concatenate([shingle, np.array(whole, np.uint64)])
        _, one = np.unique(shingle + mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)
        one = one[np.argsort(text[one], kind="stable")]
        yield first, n, text[one], shingle[one]


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, a 128-bit digest of the shingle set in two
    numbers, and the pieces of both collections."""
    def sign(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, n, text, shingle in shingle_sets(batch.column("text")):
            count = np.bincount(text, minlength=n)
            full = np.flatnonzero(count)
            begin = np.searchsorted(text, full)
            digest, pieces = np.zeros((2, n), np.uint64), np.zeros((n, 2 * PIECES), np.uint64)
            if len(full):
                digest[0, full] = np.add.reduceat(shingle, begin)
                digest[1, full] = np.add.reduceat(mix(shingle), begin)
                for k, seed in enumerate(SEEDS):
                    value = shingle * seed
                    value ^= value >> np.uint64(29)
                    least = np.minimum.reduceat(value * seed, begin)
                    pieces[full, k // PIECE_HASHES] = mix(pieces[full, k // PIECE_HASHES] + least + np.uint64(k))
            rows = slice(first, first + n)
            listed = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * 2 * PIECES), pa.array(pieces.view(np.int64).reshape(-1)))
            yield pa.record_batch({"doc_id": batch.column("doc_id")[rows], "text_key": batch.column("text_key")[rows],
                                   "n_shingles": pa.array(count), "set_a": pa.array(digest[0].view(np.int64)),
                                   "set_b": pa.array(digest[1].view(np.int64)), "pieces": listed})
    return map_batches(with_text_key(id_and_text(docs)), sign,
                       "doc_id long, text_key long, n_shingles long, set_a long, set_b long, pieces array<long>")


def shared_pieces(nodes: DataFrame) -> DataFrame:
    """``node``, ``place`` and ``piece``, for the pieces that more than one node has."""
    each = nodes.select("node", F.posexplode("pieces").alias("place", "piece"))
    # Two nodes suffice to tell, so a piece of many nodes is combined before the shuffle.
    several = each.groupBy("place", "piece").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    return each.join(several.where("least < most").select("place", "piece"), ["place", "piece"], "left_semi")


def candidate_pairs(pieces: DataFrame) -> DataFrame:
    """Pairs of nodes that share a table key: ``a``, ``b``, the number of ``tables``, and
    whether a key is ``crowded``, with more nodes than are all paired with each other.

    The first three nodes of a key are paired with each other, all others with the first
    alone. The nodes of a crowded key thus hang together over its smallest one, which is the
    same in most tables of a group of copies, and what they leave out is compared later.
    """
    first = pieces.where(f"place < {PIECES}").select("node", F.col("place").alias("i"), F.col("piece").alias("left"))
    second = pieces.where(f"place >= {PIECES}").select("node", F.col("place").alias("j"), F.col("piece").alias("right"))
    keys = first.join(second, "node").select(F.xxhash64("i", "j", "left", "right").alias("key"), "node")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What stands before the batch: the key, its first node, the node before, and how many.
        key_before, head_before, before, place_before = None, -1, -1, 0
        for batch in batches:
            key, node = batch.column("key").to_numpy(), batch.column("node").to_numpy()
            if not len(node):
                continue
            row, previous = np.arange(len(node)), np.concatenate([[before], node[:-1]])
            new = np.concatenate([[key_before is None or key[0] != key_before], key[1:] != key[:-1]])
            start = np.maximum.accumulate(np.where(new, row, -1))
            head = np.where(start >= 0, node[start], head_before)
            place = np.where(start >= 0, row - start, row + place_before + 1)
            later, third = place > 0, place == 2
            key_before, head_before, before, place_before = key[-1], head[-1], node[-1], int(place[-1])
            a, b = np.concatenate([node[later], node[third]]), np.concatenate([head[later], previous[third]])
            many = np.concatenate([place[later] > 2, np.zeros(third.sum(), bool)])
            pairs, n = np.unique(np.stack([a, b, many]), axis=1, return_counts=True)
            yield pa.record_batch({"a": pa.array(pairs[0]), "b": pa.array(pairs[1]), "n": pa.array(n), "crowded": pa.array(pairs[2] > 0)})

    pairs = keys.repartition("key").sortWithinPartitions("key", "node").mapInArrow(pair, "a long, b long, n long, crowded boolean")
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("tables"), F.max("crowded").alias("crowded"))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    def check(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            x, y = left.values.to_numpy(), right.values.to_numpy()
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return map_batches(pairs.select("a", "b").join(a, "a").join(b, "b"), check, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near duplicate documents.

    Documents are linked when they share at least 75 % of their distinct five-word
    shingles (A-Z in lower case, words between white space). Documents with equal sets are
    one node. Returns one row per input row: ``doc_id``, ``text_key``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable over links. Texts without words have no
    shingles and no links; a null doc_id counts only where a group has no other.
    """
    signed = staged(signatures(docs), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    groups = signed.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key", "pieces")).alias("one"))
    nodes = staged(groups.select(F.monotonically_increasing_id().alias("node"), *same_set, "first_id", "one.*"), "set-nodes")
    size = nodes.select("node", "n_shingles")
    pairs = candidate_pairs(staged(shared_pieces(nodes), "pieces"))
    pairs = pairs.join(size.toDF("a", "size_a"), "a").join(size.toDF("b", "size_b"), "b").selectExpr(
        "a", "b", "tables", "crowded", f"100 * least(size_a, size_b) >= {PERCENT} * greatest(size_a, size_b) as fit")
    pairs = staged(pairs, "candidates")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    places = nodes.join(wanted, "node").select("node", "doc_id", "text_key")
    texts = with_text_key(id_and_text(docs))
    texts = texts.join(places, same_row(texts, places)).select("node", "text").dropDuplicates(["node"])

    def shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, n, text, shingle in shingle_sets(batch.column("text")):
            ends = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
            yield pa.record_batch({"node": batch.column("node")[first:first + n],
                                   "shingles": pa.ListArray.from_arrays(pa.array(ends), pa.array(shingle.view(np.int64)))})
    sets = staged(map_batches(texts, shingles, "node long, shingles array<long>"), "shingle-sets")

    # First each node's likeliest partner; most other pairs then lie inside one component.
    likeliest = pairs.where("fit").groupBy("a").agg(F.max_by("b", F.struct("tables", -F.col("b"))).alias("b"))
    links = staged(confirmed(likeliest, sets), "links")
    joined = components(links)
    a, b = joined.toDF("a", "component_a"), joined.toDF("b", "component_b")
    pairs = staged(pairs.join(a, "a", "left").join(b, "b", "left").select(
        "a", "b", "fit", "crowded", F.coalesce("component_a", "a").alias("component_a"), F.coalesce("component_b", "b").alias("component_b")), "pairs")
    apart = pairs.where("component_a != component_b")

    # Components that hang together over table keys are a family. If one of its keys is
    # crowded, the pairs do not name all likely links, and the whole family is compared.
    families = components(apart.select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))).toDF("component", "family")
    crowded = pairs.where("crowded").select(F.col("component_a").alias("component")).distinct()
    crowded = families.join(families.join(crowded, "component").select("family").distinct(), "family", "left_semi")
    crowded = staged(crowded.select("component", "family"), "crowded-families")
    members = size.join(joined, "node", "left").select("node", "n_shingles", F.coalesce("component", "node").alias("component"))
    within = family_links(members.join(crowded, "component"), sets, PERCENT)

    rest = apart.where("fit").join(crowded, apart["component_a"] == crowded["component"], "left_anti").select("a", "b")
    # At 75 % similarity 17 of 40 pieces agree on average; fewer than 4 do once in 100,000 pairs.
    pieces = nodes.select("node", "pieces")
    rest = rest.join(pieces.toDF("a", "pieces_a"), "a").join(pieces.toDF("b", "pieces_b"), "b").where(
        "size(filter(zip_with(pieces_a, pieces_b, (x, y) -> x = y), same -> same)) >= 4")
    joined = components(links.union(confirmed(rest, sets)).union(within))

    members = nodes.join(joined, "node", "left").select(*same_set, "first_id", F.coalesce("component", "node").alias("component"))
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = staged(members.join(least, "component").select(*same_set, "component_id"), "classes")
    return signed.join(classes, same_set, "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row left of each near duplicate group, all columns kept.
    Documents without words stay."""
    kept = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = kept.select("doc_id", "text_key").dropDuplicates()
    return keep_rows(docs, kept).dropDuplicates(["doc_id", "text_key"]).select("row.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: size of its shingle set, its group, and whether it stays."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
