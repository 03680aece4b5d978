"""Benchmark passages inside training documents, found by suffix automata of the items."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from starforge.llm.automaton import SuffixAutomaton
from starforge.llm.tables import id_and_text, map_batches, packed_rows, read_documents

WINDOW = 10
SHARD_WORDS = 1_000_000
#: Letters in lower case, digits and all bytes beyond ASCII stay; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class ItemIndex:
    """A suffix automaton of benchmark items and which items' windows end in each state."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int) -> None:
        self.window = window
        self.automaton = SuffixAutomaton()
        self.words: dict[bytes, int] = {}
        coded = []
        for item, words in items:
            ids = [self.words.setdefault(w, len(self.words)) for w in words]
            coded.append((item, ids))
            self.automaton.add(ids, ids)
        self.least = min((min(len(ids), window) for _, ids in coded if ids), default=window)
        # found[state]: (length, items) of each window that ends in the state.
        self.found: dict[int, dict[int, set[str]]] = {}
        for item, ids in coded:
            size = min(len(ids), window)
            for at, (state, matched) in enumerate(self.automaton.matches(ids, size)):
                if ids and at + 1 >= size and matched == size:
                    self.found.setdefault(state, {}).setdefault(size, set()).add(item)

        self.ending: dict[int, list[tuple[int, set[str]]]] = {}

    def windows_at(self, state: int) -> list[tuple[int, set[str]]]:
        """Windows that end a state's substrings: its own and those of its suffixes."""
        if state not in self.ending:
            above = self.windows_at(self.automaton.link[state]) if state > 0 else []
            self.ending[state] = [*self.found.get(state, {}).items(), *above]
        return self.ending[state]

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans covered by windows, merged and in order, and the items they are from."""
        ids = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        known = np.concatenate([[False], ids >= 0, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in edges[edges[:, 1] - edges[:, 0] >= self.least].tolist():
            run = ids[start:end].tolist()
            for at, (state, matched) in enumerate(self.automaton.matches(run, self.window), start + 1):
                if matched < self.least:
                    continue
                longest = 0
                for size, owners in self.windows_at(state):
                    if size <= matched:
                        longest = max(longest, size)
                        items |= owners
                if longest:
                    spans = joined(spans, at - longest, at)
        return spans, items


def joined(spans: list[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    """Append a span whose end is the greatest so far, merging what it touches."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))
    return spans


def item_shards(items: DataFrame, window: int, shard_words: int) -> Iterator[ItemIndex]:
    """Automata of at most about ``shard_words`` words each, read item by item."""
    rows = items.select(F.col("item_id").cast("string"), F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    shard, size = [], 0
    for item, text in rows.where(F.length(F.trim("text")) > 0).toLocalIterator():
        words = words_of(bytes(text))
        shard.append((str(item), words))
        size += len(words)
        if size >= shard_words:
            yield ItemIndex(shard, window)
            shard, size = [], 0
    yield ItemIndex(shard, window)


def benchmark_spans(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                    shard_words: int = SHARD_WORDS) -> DataFrame:
    """Find every benchmark window in the documents.

    Words are ASCII letters and digits in lower case and any other character beyond
    ASCII. An item's windows are its runs of ``window`` words; a shorter item is one window.
    Items go into automata of bounded size; documents stream through one after another in a
    single scan, and no document moves. Returns one row per input row: ``doc_id``,
    ``text_key``, ``n_words``, ``spans`` (word positions from start to before end, merged)
    and ``items`` (sorted). Null texts and items have no words.
    """
    found = id_and_text(docs).select(
        "doc_id", "text", F.expr("cast(null as array<struct<start:int,end:int>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"), F.lit(0).cast("long").alias("n_words"))
    for index in item_shards(items, window, shard_words):
        found = map_batches(found, tracker(index), "doc_id long, text string, spans array<struct<start:int,end:int>>, "
                                                   "items array<string>, n_words long")
    return found.select("doc_id", F.xxhash64("text").alias("text_key"), "n_words", "spans", "items")


def tracker(index: ItemIndex):
    """Streams a batch of documents through one automaton and adds what it finds."""
    def track(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        spans_out, items_out, counts = [], [], []
        texts = batch.column("text").cast(pa.binary())
        for text, spans, items in zip(texts, batch.column("spans"), batch.column("items")):
            words = words_of(text.as_py())
            new_spans, new_items = index.hits(words)
            before = [(s["start"], s["end"]) for s in spans.as_py() or []]
            merged: list[tuple[int, int]] = []
            for start, end in sorted(new_spans + before):
                merged = joined(merged, start, max(end, merged[-1][1] if merged else 0))
            spans_out.append([{"start": s, "end": e} for s, e in merged])
            items_out.append(sorted(new_items.union(items.as_py())))
            counts.append(len(words))
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": batch.column("text"),
                               "spans": pa.array(spans_out, span), "items": pa.array(items_out, pa.list_(pa.string())),
                               "n_words": pa.array(counts, pa.int64())})
    return track


def words_hit():
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, most_coverage: float = 0.5) -> DataFrame:
    """Documents without benchmark passages, all columns kept.

    Words inside a passage are cut out of the text together with what separates them. A
    document of which passages cover more than ``most_coverage`` goes altogether; documents
    without a passage stay byte for byte.
    """
    rows = packed_rows(docs).select("row", "doc_id", F.col("row.text").alias("text"))
    indexes = list(item_shards(items, WINDOW, SHARD_WORDS))

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts, keep = [], []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            words = words_of(text or b"")
            spans: list[tuple[int, int]] = []
            for span in sorted(s for index in indexes for s in index.hits(words)[0]):
                spans = joined(spans, span[0], max(span[1], spans[-1][1] if spans else 0))
            texts.append(without_words(text, spans) if spans else text)
            keep.append(sum(e - s for s, e in spans) <= most_coverage * len(words))
        yield pa.record_batch({"row": batch.column("row"), "new_text": pa.array(texts, pa.binary()).cast(pa.string()),
                               "keep": pa.array(keep, pa.bool_())})

    schema = StructType([rows.schema["row"], StructField("new_text", StringType()), StructField("keep", BooleanType())])
    cleaned = map_batches(rows, cut, schema).where("keep")
    same_text = F.col("new_text").eqNullSafe(F.col("row.text"))
    out = {c: F.col("row")[c] for c in docs.columns}
    out["text"] = F.col("new_text")
    if "n_chars" in out:
        out["n_chars"] = F.when(same_text, F.col("row.n_chars")).otherwise(F.length("new_text")).cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*[column.alias(name) for name, column in out.items()])


def without_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Cut the bytes from the first word of each span up to the next word left."""
    plain = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
    starts = np.flatnonzero(plain & ~np.concatenate([[False], plain[:-1]])).tolist() + [len(text)]
    parts, at = [], 0
    for start, end in spans:
        parts.append(text[at:starts[start]])
        at = starts[end]
    return b"".join([*parts, text[at:]])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many words benchmark passages cover, and of which items."""
    found = benchmark_spans(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", words_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
