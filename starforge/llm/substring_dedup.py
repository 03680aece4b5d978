"""Removal of word sequences that appeared earlier, by suffix automata of reference shards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starforge.llm.automaton import SuffixAutomaton
from starforge.llm.repeats import Passages, Rule, Symbols, covered, repeated_spans
from starforge.llm.tables import map_batches, read_documents
from starforge.llm.words import word_bounds, word_hashes

WINDOW, GRAM = 20, 5


def word_symbols(data: np.ndarray, offsets: np.ndarray) -> Symbols:
    starts, ends = word_bounds(data, offsets)
    values = word_hashes(data, starts, ends)
    return Symbols(values, values, np.searchsorted(offsets, starts, side="right") - 1)


def seen_earlier(passages: Passages) -> np.ndarray:
    """Matching statistics of passages against an automaton of all passages of their anchor.

    Passages enter the automaton in order of document and start, so the first mark of a
    state is the earliest place of its substrings. A window is repeated if its state was
    first marked before the window itself.
    """
    width = passages.window
    seen = np.zeros(int((np.diff(passages.offsets) - width + 1).sum()), bool)
    first_window = np.concatenate([[0], np.cumsum(np.diff(passages.offsets) - width + 1)])
    order = np.argsort(passages.gram, kind="stable")
    for shard in np.split(order, np.flatnonzero(np.diff(passages.gram[order])) + 1):
        if len(shard) < 2:
            continue
        automaton, texts = SuffixAutomaton(), []
        for run in shard.tolist():
            begin, end = int(passages.offsets[run]), int(passages.offsets[run + 1])
            texts.append((run, begin, passages.raw[begin:end].tolist()))
            automaton.add(texts[-1][2], range(begin, end))
        first = automaton.first
        for run, begin, words in texts:
            window = int(first_window[run]) - width + 1
            for i, (state, matched) in enumerate(automaton.matches(words, width)):
                if matched == width and first[state] < begin + i:
                    seen[window + i] = True
    return seen


EARLIER_START = Rule(word_symbols, WINDOW, GRAM, within=True, resolve=seen_earlier)


def without_repeated_words(docs: DataFrame) -> DataFrame:
    """Cut every word covered by 20 consecutive words that also start earlier, in a document
    of smaller id or further up in the same one.

    Words stand between white space and count as they are. Windows are judged on the texts
    as given. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by blanks. Null texts have no words.
    """
    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
            words = text.as_py().split()
            counts.append(len(words))
            if spans.is_valid:
                gone = covered(spans.as_py(), len(words)).tolist()
                words = [w for w, g in zip(words, gone) if not g]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                               "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})
    return map_batches(repeated_spans(docs, EARLIER_START), cut, "doc_id long, n_words long, n_removed long, kept string")


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words removed, and a digest of what stays."""
    return without_repeated_words(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) as kept_sha256")
