"""Exact duplicates among documents, found by comparing recipes of content-defined chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.tables import (
    id_and_text,
    keep_rows,
    map_batches,
    read_documents,
    staged,
    text_blocks,
    with_text_key,
)
from starforge.llm.words import BYTE_VALUE, LOWER

MIN_CHUNK, MEAN_CHUNK, MAX_CHUNK = 256, 2048, 65536
DIGEST_BYTES = 16


def cut_points(data: np.ndarray, mean: int = MEAN_CHUNK) -> np.ndarray:
    """Positions after which the content allows a cut: a hash of the last 8 bytes hits zero."""
    value = (BYTE_VALUE[data] >> np.uint64(32)).astype(np.uint32)
    for step in (1, 2, 4):
        value[step:] = value[step:] + (value[:-step] << np.uint32(step)) * np.uint32(0x9E3779B1)
    return np.flatnonzero((value >> np.uint32(7)) % np.uint32(mean) == 0) + 1


def chunks_of(text: bytes, cuts: list[int]) -> Iterator[bytes]:
    """Cut a text at the first allowed point past the least size, or at the greatest size."""
    start = 0
    for cut in [*cuts, len(text)]:
        while cut - start > MAX_CHUNK:
            yield text[start:start + MAX_CHUNK]
            start += MAX_CHUNK
        if cut - start >= MIN_CHUNK or cut == len(text) > start:
            yield text[start:cut]
            start = cut


def chunked_texts(column: pa.Array) -> Iterator[tuple[bytes, list[bytes]]]:
    """Each text with A-Z in lower case, and its chunks."""
    for _, data, offsets in text_blocks(column):
        data = LOWER[data]
        whole = data.tobytes()
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            text = whole[start:end]
            # Cuts depend on this text alone, so equal texts have equal chunks.
            cuts = cut_points(data[start:end]).tolist() if end - start > MIN_CHUNK else []
            yield text, list(chunks_of(text, cuts))


def clashing_chunks(docs: DataFrame, digest_bytes: int) -> dict[tuple[bytes, bytes], int]:
    """Chunks whose digest also belongs to another content, numbered within the digest.

    Every distinct chunk is compared byte by byte with those of the same digest. With 16
    digest bytes fewer than one clash is expected in 2**60 chunks, which bounds the answer.
    """
    def distinct(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, None] = {}
        for _, chunks in chunked_texts(batch.column("text")):
            seen.update(dict.fromkeys(chunks))
        digests = [hashlib.blake2b(c, digest_size=digest_bytes).digest() for c in seen]
        yield pa.record_batch({"digest": pa.array(digests, pa.binary()), "chunk": pa.array(list(seen), pa.binary())})

    store = map_batches(docs.select("text"), distinct, "digest binary, chunk binary")
    store = store.repartition("digest").dropDuplicates(["digest", "chunk"])
    several = store.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest").collect()
    if not several:
        return {}
    order = Window.partitionBy("digest").orderBy("chunk")
    found = store.where(F.col("digest").isin([bytes(r["digest"]) for r in several]))
    return {(bytes(r["digest"]), bytes(r["chunk"])): r["n"]
            for r in found.withColumn("n", F.row_number().over(order)).collect()}


def exact_duplicates(docs: DataFrame, digest_bytes: int = DIGEST_BYTES) -> DataFrame:
    """Groups of documents whose texts are equal once A-Z is lower case.

    Texts are cut where their content says so. Each distinct chunk travels once to be
    checked against others of its digest; after that only recipes, the ordered chunk
    identifiers of a document, are compared. Returns one row per input row: ``doc_id``,
    ``text_key``, ``keep_id`` (largest doc_id of the group), ``group_size``, ``kept``,
    ``text_sha256``. Null texts count as empty and are equal to each other; a null doc_id
    stays only in a group without any other id; repeated rows count each time, and all
    rows under the largest id are ``kept``.
    """
    docs = with_text_key(id_and_text(docs))
    clashes = clashing_chunks(docs, digest_bytes)

    def recipe(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        recipes, shas = [], []
        for text, chunks in chunked_texts(batch.column("text")):
            parts = []
            for chunk in chunks:
                digest = hashlib.blake2b(chunk, digest_size=digest_bytes).digest()
                parts.append(digest + clashes.get((digest, chunk), 0).to_bytes(4, "big"))
            recipes.append(b"".join(parts))
            shas.append(hashlib.sha256(text).hexdigest())
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                               "recipe": pa.array(recipes, pa.binary()), "text_sha256": pa.array(shas, pa.string())})

    recipes = staged(map_batches(docs, recipe, "doc_id long, text_key long, recipe binary, text_sha256 string"), "recipes")
    groups = staged(recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "equal-recipes")
    return recipes.join(groups, "recipe", "left").select(
        "doc_id", "text_key",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256",
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row left of each group of equal texts, all columns kept."""
    kept = exact_duplicates(docs).where("kept").select("doc_id", "text_key")
    return keep_rows(docs, kept).dropDuplicates(["doc_id", "text_key"]).select("row.*")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: which row stays of its group of equal texts."""
    return exact_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
