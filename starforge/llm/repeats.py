"""Passages of a fixed length that repeat anywhere in a corpus.

Comparing all windows of all documents would move the corpus many times over. Instead the
content picks anchors: of the grams in a window, the one with the smallest hash. Equal
windows have equal anchors, so

1. documents report the hashes of their anchors and of the passages around them. Where an
   anchor has the same passage everywhere, as in copies, the order of the documents settles it;
2. only around anchors with different passages does text travel, to the task that holds the
   same anchor, and a resolver there says which windows appeared earlier;
3. the answers return to their documents as spans.

What equals an earlier text of the same batch is answered on the spot, so a passage in a
third of all documents reaches the task of its anchor once per batch. An anchor in many
different passages, as a frequent line has it, would still gather them all in one task. So
its windows travel one by one, each to a task that its whole text picks.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.tables import id_and_text, map_batches, staged, text_blocks
from starforge.llm.words import BASE, mix, powers_to

POSITION_BITS = 24
FIRST_ID = -(1 << 63)
BUCKET_BYTES = 8 << 20
#: An anchor with more different passages is hot. Every task knows the hot anchors, so from
#: 2 GB of text on the limit grows with the corpus, and their number does not.
HOT_PASSAGES, HOT_SHARE = 256, 1 << 23


@dataclass
class Symbols:
    """A block of texts as symbols: ``values`` to hash, ``raw`` to compare, and each symbol's text."""

    values: np.ndarray
    raw: np.ndarray
    text: np.ndarray


@dataclass(frozen=True)
class Rule:
    """What repeats: windows of ``window`` symbols, found by grams of ``gram`` symbols.

    ``within`` says whether an earlier start in the same document counts. ``resolve`` gets
    passages of one bucket, sorted by place, and marks the windows seen earlier.
    """

    symbols: Callable[[np.ndarray, np.ndarray], Symbols]
    window: int
    gram: int
    within: bool
    resolve: Callable[[Passages], np.ndarray]


@dataclass
class Passages:
    """Runs of consecutive windows with one anchor, in order of document and start.

    Run ``i`` has the symbols ``raw[offsets[i]:offsets[i + 1]]``; its windows start at each
    of them but the last ``window - 1``.
    """

    window: int
    doc: np.ndarray
    gram: np.ndarray
    raw: np.ndarray
    offsets: np.ndarray

    def window_starts(self) -> tuple[np.ndarray, np.ndarray]:
        """Place in ``raw`` of every window, and its run."""
        count = np.diff(self.offsets) - self.window + 1
        run = np.repeat(np.arange(len(count)), count)
        return np.arange(len(run)) + run * (self.window - 1), run


def gram_values(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values, from one running sum."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers_to(BASE, n)[:n], out=total[1:])
    out = (total[size:] - total[:-size]) * powers_to(pow(BASE, -1, 1 << 64), n)[:n - size + 1]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def span_values(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values from each ``first`` up to ``end``, wherever they stand."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers_to(BASE, n)[:n], out=total[1:])
    return mix((total[end] - total[first]) * powers_to(pow(BASE, -1, 1 << 64), n)[first] + (end - first).astype(np.uint64))


def anchor_runs(symbols: Symbols, rule: Rule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of every run of windows with one anchor, and its hash."""
    firsts, lasts, grams = [], [], []
    step = (1 << POSITION_BITS) - rule.window
    for base in range(0, max(len(symbols.values) - rule.window + 1, 0), step):
        part = slice(base, base + step + rule.window - 1)
        gram = gram_values(symbols.values[part], rule.gram)
        # Among equal hashes the leftmost gram wins, in every window alike.
        low = np.uint64((1 << POSITION_BITS) - 1)
        least = (gram & ~low) | np.arange(len(gram), dtype=np.uint64)
        width, reach = rule.window - rule.gram + 1, 1
        while reach < width:
            more = min(reach, width - reach)
            least = np.minimum(least[:-more], least[more:])
            reach += more
        text = symbols.text[part]
        start = np.flatnonzero(text[:len(least)] == text[rule.window - 1:])
        anchor = (least[start] & low).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(start) != 1)])) if len(start) else start
        firsts.append(start[new] + base)
        lasts.append(start[np.append(new[1:], len(start)) - 1] + base if len(start) else start)
        grams.append(gram[anchor[new]])
    if not firsts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(firsts), np.concatenate(lasts), np.concatenate(grams)


def in_buckets(bucket: np.ndarray, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """One row per bucket with the columns' values as lists."""
    order = np.argsort(bucket, kind="stable")
    present, start = np.unique(bucket[order], return_index=True)
    ends = pa.array(np.append(start, len(order)).astype(np.int32))
    return pa.record_batch({"bucket": pa.array(present, pa.int32()),
                            **{name: pa.ListArray.from_arrays(ends, values.take(pa.array(order))) for name, values in columns.items()}})


def flat(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays([chunk.flatten() for chunk in table[name].chunks])


def numbers(table: pa.Table, name: str) -> np.ndarray:
    return flat(table, name).to_numpy(zero_copy_only=False)


def shared_anchors(texts: DataFrame, rule: Rule, buckets: int, most: int) -> DataFrame:
    """``row_key``, ``grams`` and ``seen``: the anchors of a document that have other passages
    elsewhere, and those whose passage is the same everywhere and stood in an earlier document.
    Rows without a key list the hot anchors, those with more than ``most`` passages; passages
    are counted once per batch."""
    def ask(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = batch.sort_by([("doc_id", "ascending"), ("row_key", "ascending")])
        keys, ids = batch.column("row_key").to_numpy(), batch.column("doc_id").to_numpy()
        grams, rows, contents = [], [], []
        for first, data, offsets in text_blocks(batch.column("text")):
            symbols = rule.symbols(data, offsets)
            start, last, gram = anchor_runs(symbols, rule)
            grams.append(gram)
            rows.append(symbols.text[start] + first)
            contents.append(span_values(symbols.values, start, last + rule.window))
        gram, row, content = np.concatenate(grams), np.concatenate(rows), np.concatenate(contents)
        if not len(gram):
            return
        content = content[np.lexsort((content, gram))]
        order = np.argsort(gram, kind="stable")
        gram, row = gram[order], row[order]
        new = np.concatenate([[True], gram[1:] != gram[:-1]])
        other = new | np.concatenate([[True], row[1:] != row[:-1]])
        group = np.cumsum(new) - 1
        passages = np.bincount(group, new | np.concatenate([[True], content[1:] != content[:-1]])).astype(np.int32)[group]
        head = row[new][group]
        later = ids[row] != ids[head]
        known = np.bincount(group, other)[group] > 1
        alike = passages == 1
        if rule.within:
            later |= keys[row] != keys[head]
            # Several places in the earliest document are compared window by window.
            again = np.bincount(group, ~later)[group] > 1
            known |= again
            known &= ~alike | again
        else:
            known &= ~alike
        # The earliest document of the batch asks for each anchor; the others already know.
        seen = later & alike
        gram, row, content, passages, known, seen, asks = (
            column[other] for column in (gram, row, content, passages, known & ~seen, seen, ~later))
        key = keys[row]
        bucket = np.where(asks, gram % np.uint64(buckets), key.astype(np.uint64) % np.uint64(buckets))
        yield in_buckets(bucket, {
            "row_key": pa.array(key), "doc_id": pa.array(np.where(asks, ids[row], 0)), "gram": pa.array(gram.view(np.int64)),
            "content": pa.array(np.where(asks, content.view(np.int64), 0)), "known": pa.array(known), "seen": pa.array(seen),
            "asks": pa.array(asks), "passages": pa.array(passages)})

    def answer(table: pa.Table) -> pa.Table:
        key, doc, gram, content, known, seen, asks, passages = (
            numbers(table, c) for c in ("row_key", "doc_id", "gram", "content", "known", "seen", "asks", "passages"))
        hot = gram[:0]
        asking = np.flatnonzero(asks)
        order = asking[np.argsort(gram[asking], kind="stable")]
        if len(order):
            start = np.flatnonzero(np.concatenate([[True], gram[order][1:] != gram[order][:-1]]))
            size = np.diff(np.append(start, len(order)))
            hot = gram[order[start]][np.add.reduceat(passages[order].astype(np.int64), start) > most]
            key_of, doc_of, content_of = key[order], doc[order], content[order]
            shared = np.logical_or.reduceat(known[order], start)
            differ = (shared | (np.maximum.reduceat(passages[order], start) > 1)
                      | (np.minimum.reduceat(content_of, start) != np.maximum.reduceat(content_of, start)))
            later = doc_of != np.repeat(np.minimum.reduceat(doc_of, start), size)
            if rule.within:
                first_key = np.minimum.reduceat(np.where(later, np.iinfo(np.int64).max, key_of), start)
                later |= key_of != np.repeat(first_key, size)
                differ |= np.add.reduceat((~later).astype(np.int64), start) > 1
            known, seen = known.copy(), seen.copy()
            known[order] = np.repeat((shared | (size > 1)) & differ, size)
            seen[order] = later & ~np.repeat(differ, size)
        found = np.flatnonzero(known | seen)
        key, gram = np.concatenate([key[found], hot]), np.concatenate([gram[found], hot])
        is_hot = np.arange(len(key)) >= len(found)
        return pa.Table.from_batches([in_buckets(key.astype(np.uint64) % np.uint64(buckets), {
            "row_key": pa.array(key), "gram": pa.array(gram), "seen": pa.array(np.concatenate([seen[found], hot != hot])),
            "hot": pa.array(is_hot)})])

    def collect(table: pa.Table) -> pa.Table:
        key, gram, seen, is_hot = (numbers(table, c) for c in ("row_key", "gram", "seen", "hot"))
        present = np.unique(key[~is_hot])

        def lists(chosen: np.ndarray, last: np.ndarray) -> pa.Array:
            """The chosen anchors of each present key, then ``last`` for the row without a key."""
            order = np.flatnonzero(chosen)
            order = order[np.argsort(key[order], kind="stable")]
            ends = np.append(np.searchsorted(key[order], present), [len(order), len(order) + len(last)])
            return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate([gram[order], last])))
        return pa.table({"row_key": pa.array([*present.tolist(), None], pa.int64()),
                         "grams": lists(~seen & ~is_hot, gram[is_hot]), "seen": lists(seen & ~is_hot, gram[:0])})

    asked = map_batches(texts.select("row_key", "doc_id", "text"), ask,
                        "bucket int, row_key array<long>, doc_id array<long>, gram array<long>, content array<long>, "
                        "known array<boolean>, seen array<boolean>, asks array<boolean>, passages array<int>")
    answers = asked.groupBy("bucket").applyInArrow(
        answer, "bucket int, row_key array<long>, gram array<long>, seen array<boolean>, hot array<boolean>")
    return answers.groupBy("bucket").applyInArrow(collect, "row_key long, grams array<long>, seen array<long>")


def joined(start: np.ndarray, last: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows, those that follow one another in a text as one."""
    order = np.argsort(start)
    start, last, text = start[order], last[order], text[order]
    new = np.concatenate([[True], (start[1:] != last[:-1] + 1) | (text[1:] != text[:-1])])[:len(start)]
    return start[new], last[np.append(new[1:], True)[:len(start)]], text[new]


def seen_before(passages: list[bytes], doc: np.ndarray, key: np.ndarray, start: np.ndarray, within: bool,
                earliest: dict[bytes, tuple[int, int, int]]) -> np.ndarray:
    """Which passages, given in order, wholly equal an earlier one that counts. Only the rest
    need a comparison window by window."""
    done = np.zeros(len(passages), bool)
    for i, (passage, place) in enumerate(zip(passages, zip(doc.tolist(), key.tolist(), start.tolist()))):
        first = earliest.setdefault(passage, place)
        done[i] = first != place if within else first[0] != place[0]
    return done


def earlier_windows(texts: DataFrame, anchors: DataFrame, rule: Rule, buckets: int) -> DataFrame:
    """``row_key``, ``start`` and ``end``: runs of symbols covered by windows seen earlier."""
    width = rule.window
    hot = anchors.where("row_key is null").select(F.explode("grams").alias("gram")).toPandas()["gram"].to_numpy(np.int64)
    shared_hot = texts.sparkSession.sparkContext.broadcast(np.sort(hot).view(np.uint64))

    def send(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = batch.sort_by([("doc_id", "ascending"), ("row_key", "ascending")])
        keys, ids = batch.column("row_key").to_numpy(), batch.column("doc_id").to_numpy()
        earliest: dict[bytes, tuple[int, int, int]] = {}
        for first, data, offsets in text_blocks(batch.column("text")):
            symbols = rule.symbols(data, offsets)
            start, last, gram = anchor_runs(symbols, rule)
            text = symbols.text[start] + first
            mark = lambda g, t: g ^ (t.astype(np.uint64) * np.uint64(BASE))

            def listed(name: str) -> np.ndarray:
                anchors = batch.column(name)[first:first + len(offsets) - 1]
                owner = np.repeat(np.arange(first, first + len(anchors)), anchors.value_lengths().to_numpy())
                return np.isin(mark(gram, text), mark(anchors.flatten().to_numpy().view(np.uint64), owner))
            seen = listed("seen")
            use = listed("grams") & ~seen
            settled = start[seen], last[seen], text[seen]
            start, last, gram, text = start[use], last[use], gram[use], text[use]
            single = np.isin(gram, shared_hot.value)
            count = np.where(single, last - start + 1, 1)
            run = np.repeat(np.arange(len(start)), count)
            start = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            single, gram, text = single[run], gram[run], text[run]
            last = np.where(single, start, last[run])
            begins = np.searchsorted(symbols.text, text - first)
            passages = [symbols.raw[a:b + width].tobytes() for a, b in zip(start.tolist(), last.tolist())]
            whole = np.array([zlib.crc32(passages[i]) for i in np.flatnonzero(single).tolist()], np.uint64)
            gram[single] = mix(gram[single] + whole)
            done = seen_before(passages, ids[text], keys[text], start - begins, rule.within, earliest)
            whole_start, whole_last, whole_text = joined(*map(np.concatenate, zip(settled, (start[done], last[done], text[done]))))
            left = np.flatnonzero(~done)
            passages = [passages[i] for i in left.tolist()] + [b""] * len(whole_start)
            done = np.arange(len(passages)) >= len(left)
            start, last, text = (np.concatenate([a[left], b]) for a, b in (
                (start, whole_start), (last, whole_last), (text, whole_text)))
            gram, begins = np.concatenate([gram[left], np.zeros(len(whole_start), np.uint64)]), np.searchsorted(symbols.text, text - first)
            if not len(start):
                continue
            key = keys[text]
            bucket = np.where(done, key.astype(np.uint64) % np.uint64(buckets), gram % np.uint64(buckets))
            yield in_buckets(bucket, {
                "row_key": pa.array(key), "doc_id": pa.array(ids[text]), "start": pa.array((start - begins).astype(np.int32)),
                "windows": pa.array((last - start + 1).astype(np.int32)), "gram": pa.array(gram.view(np.int64)), "done": pa.array(done),
                "passage": pa.array(passages, pa.binary())})

    def settle(table: pa.Table) -> pa.Table:
        key, doc, start, windows, gram, done = (numbers(table, c) for c in ("row_key", "doc_id", "start", "windows", "gram", "done"))
        start, windows, done = start.astype(np.int64), windows.astype(np.int64), done.copy()
        open_runs = np.flatnonzero(~done)
        open_runs = open_runs[np.lexsort((start[open_runs], key[open_runs], doc[open_runs]))]
        passages = flat(table, "passage").take(pa.array(open_runs)).to_pylist()
        done[open_runs] = seen_before(passages, doc[open_runs], key[open_runs], start[open_runs], rule.within, {})
        # Windows can only equal those of another passage with the same anchor.
        _, group, size = np.unique(gram[open_runs], return_inverse=True, return_counts=True)
        use = ~done[open_runs] & (size[group] > 1)
        raw = b"".join([p for p, u in zip(passages, use.tolist()) if u])
        open_runs = open_runs[use]
        raw = np.frombuffer(raw, rule.symbols(np.zeros(0, np.uint8), np.zeros(1, np.int64)).raw.dtype)
        offsets = np.concatenate([[0], np.cumsum(windows[open_runs] + width - 1)])
        passages = Passages(width, doc[open_runs], gram[open_runs], raw, offsets)
        seen = np.flatnonzero(rule.resolve(passages)) if len(open_runs) else np.zeros(0, np.int64)
        _, run = passages.window_starts()
        first_window = np.concatenate([[0], np.cumsum(windows[open_runs])])
        at = start[open_runs][run[seen]] + seen - first_window[run[seen]]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(run[seen]) != 0) | (np.diff(seen) != 1)])[:len(seen)])
        last = np.append(new[1:], len(seen)) - 1 if len(seen) else new
        whole = np.flatnonzero(done)
        return pa.table({"row_key": pa.array(np.concatenate([key[whole], key[open_runs][run[seen[new]]]])),
                         "start": pa.array(np.concatenate([start[whole], at[new]])),
                         "end": pa.array(np.concatenate([start[whole] + windows[whole], at[last] + 1]) + width - 1)})

    schema = ("bucket int, row_key array<long>, doc_id array<long>, start array<int>, windows array<int>, "
              "gram array<long>, done array<boolean>, passage array<binary>")
    sent = map_batches(texts.join(anchors, "row_key"), send, schema)
    return sent.groupBy("bucket").applyInArrow(settle, "row_key long, start long, end long")


def repeated_spans(docs: DataFrame, rule: Rule) -> DataFrame:
    """Every document with the spans of symbols that windows seen earlier cover.

    Returns one row per input row: ``doc_id``, ``text`` (null as empty) and ``spans``, an
    array of ``start`` and ``end``, unsorted and overlapping, or null. A null doc_id comes
    before all others. Rows equal in id and text are one document; other rows that share an
    id are documents of equal rank.
    """
    texts = id_and_text(docs).withColumn("row_key", F.xxhash64("doc_id", "text"))
    ranked = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(FIRST_ID)))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    anchors = staged(shared_anchors(ranked, rule, buckets, max(HOT_PASSAGES, size // HOT_SHARE)), "shared-anchors")
    spans = earlier_windows(ranked, anchors, rule, buckets).groupBy("row_key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(staged(spans, "repeated-spans"), "row_key", "left").drop("row_key")


def covered(spans: list[dict[str, int]] | None, length: int) -> np.ndarray:
    """Which of ``length`` symbols lie in any of the spans."""
    change = np.zeros(length + 1, np.int64)
    for span in spans or []:
        change[span["start"]] += 1
        change[span["end"]] -= 1
    return np.cumsum(change[:-1]) > 0
