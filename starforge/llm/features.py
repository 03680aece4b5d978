"""Numeric features of texts for the linear and factorised classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.tables import id_and_text, map_batches, text_blocks
from starforge.llm.words import LOWER, word_bounds, word_hashes

#: One number per text; shares lie between 0 and 1.
STRUCTURE = ("words", "distinct_words", "repeated_neighbours", "capitals", "symbols", "digits", "beyond_ascii",
             "word_length", "marked_words", "distinct_lines")
BUCKET_BITS = 20
PREFIX_BYTES = (4, 5, 6)
HASH_BITS = 44


def kind_table(test) -> np.ndarray:
    return np.array([test(b) for b in range(256)])


CAPITAL = kind_table(lambda b: 65 <= b <= 90)
DIGIT = kind_table(lambda b: 48 <= b <= 57)
WIDE = kind_table(lambda b: b >= 128)
SYMBOL = kind_table(lambda b: 33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,'-")


@dataclass
class Block:
    """Some whole texts: words in order, and the distinct words of each text."""

    first: int
    n_texts: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of_word: np.ndarray
    words: np.ndarray
    distinct_text: np.ndarray
    distinct_word: np.ndarray
    structure: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        return word_hashes(self.data, self.starts, np.minimum(self.ends, self.starts + size)) + np.uint64(size)


def blocks(column: pa.Array) -> Iterator[Block]:
    for first, raw, offsets in text_blocks(column):
        n = len(offsets) - 1
        data = LOWER[raw]
        starts, ends = word_bounds(data, offsets)
        owner = np.searchsorted(offsets, starts, side="right") - 1
        words = word_hashes(data, starts, ends)
        keys = np.unique(owner.astype(np.uint64) << np.uint64(HASH_BITS) | words >> np.uint64(64 - HASH_BITS))
        texts, distinct = (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1)
        n_words = np.bincount(owner, minlength=n)
        size = np.maximum(np.diff(offsets), 1)

        def share(hit: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(hit)])
            return (total[offsets[1:]] - total[offsets[:-1]]) / size

        per_word = np.maximum(n_words, 1)
        again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        marked = SYMBOL[data[ends - 1]] if len(ends) else np.zeros(0, bool)
        line_ends = raw == 10
        line_of_word = np.concatenate([[0], np.cumsum(line_ends)])[starts] if len(starts) else starts
        new_line = np.flatnonzero(np.diff(line_of_word, prepend=-1))
        line_hash = np.add.reduceat(words * (ends - starts).astype(np.uint64), new_line) if len(new_line) else words[:0]
        line_owner = owner[new_line]
        lines = np.bincount(line_owner, minlength=n)
        distinct_lines = np.unique(line_owner.astype(np.uint64) << np.uint64(HASH_BITS) | line_hash >> np.uint64(64 - HASH_BITS))
        structure = np.stack([
            np.log1p(n_words) / 10, np.bincount(texts, minlength=n) / per_word,
            np.bincount(owner[1:][again], minlength=n) / per_word, share(CAPITAL[raw]), share(SYMBOL[raw]), share(DIGIT[raw]),
            share(WIDE[raw]), np.bincount(owner, ends - starts, minlength=n) / per_word / 20,
            np.bincount(owner, marked, minlength=n) / per_word,
            np.bincount((distinct_lines >> np.uint64(HASH_BITS)).astype(np.int64), minlength=n) / np.maximum(lines, 1),
        ], axis=1).astype(np.float32)
        yield Block(first, n, data, starts, ends, owner, words, texts, distinct, structure)


def bucket(hashes: np.ndarray, bits: int = HASH_BITS) -> np.ndarray:
    """The top bits of hashes of ``bits`` bits, as feature numbers."""
    return (hashes >> np.uint64(bits - BUCKET_BITS)).astype(np.int32)


def labelled_sample(docs: DataFrame, labels: DataFrame, learn_from: Column, most: int) -> DataFrame:
    """Up to ``most`` labelled documents in an order that does not depend on the data's
    layout: ``doc_id``, ``text`` and the label columns. Of an id's several label rows the
    greatest counts, compared column by column."""
    marks = F.max(F.struct(*[c for c in labels.columns if c != "doc_id"])).alias("marks")
    chosen = (labels.where(F.col("doc_id").isNotNull() & learn_from).groupBy("doc_id").agg(marks).select("doc_id", "marks.*")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return id_and_text(docs).join(F.broadcast(chosen), "doc_id")


def sample_features(sample: DataFrame, label_columns: list[str], prefixes: bool) -> dict[str, np.ndarray]:
    """Labels and features of a bounded sample, on the driver. Rows that agree in labels and
    in every feature count once; no other row is left out. Returns ``labels``, ``structure``,
    and for every ``feature`` the number of its ``text``."""
    def describe(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column("text")):
            features, digests = [], []
            hashes = [block.words, *(block.prefixes(p) for p in PREFIX_BYTES)] if prefixes else []
            ends = np.searchsorted(block.text_of_word, np.arange(block.n_texts + 1))
            distinct = np.searchsorted(block.distinct_text, np.arange(block.n_texts + 1))
            for i in range(block.n_texts):
                own = slice(ends[i], ends[i + 1])
                numbers = [bucket(h[own], 64) for h in hashes] or [bucket(block.distinct_word[distinct[i]:distinct[i + 1]])]
                features.append(np.unique(np.concatenate(numbers)))
                marks = [batch.column(c)[block.first + i].as_py() for c in label_columns]
                seen = repr(marks).encode() + block.structure[i].tobytes() + features[-1].tobytes()
                digests.append(blake2b(seen, digest_size=16).digest())
            rows = slice(block.first, block.first + block.n_texts)
            out = {c: batch.column(c)[rows] for c in label_columns}
            out["structure"] = pa.array(list(block.structure), pa.list_(pa.float32()))
            out["features"] = pa.array(features, pa.list_(pa.int32()))
            yield pa.record_batch({**out, "digest": pa.array(digests, pa.binary())})

    schema = ", ".join(f"{c} int" for c in label_columns) + ", structure array<float>, features array<int>, digest binary"
    table = map_batches(sample, describe, schema).toArrow()
    _, one = np.unique(table["digest"].to_numpy(), return_index=True)
    table = table.take(one).combine_chunks()
    lists = pa.concat_arrays(table["features"].chunks) if len(one) else pa.array([], pa.list_(pa.int32()))
    return {"labels": np.stack([table[c].to_numpy() for c in label_columns], 1) if len(one) else np.zeros((0, len(label_columns)), int),
            "structure": np.array(table["structure"].to_pylist(), np.float32).reshape(-1, len(STRUCTURE)),
            "text": np.repeat(np.arange(len(one), dtype=np.int32), lists.value_lengths().to_numpy()),
            "feature": lists.flatten().to_numpy()}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam steps for a list of arrays, changed in place."""

    def __init__(self, weights: list[np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        fix = np.sqrt(1 - 0.999 ** self.step) / (1 - 0.9 ** self.step)
        for w, g, m, s in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= (self.rate * fix * m / (np.sqrt(s) + 1e-8)).astype(w.dtype)
