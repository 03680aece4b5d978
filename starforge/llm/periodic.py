"""Runs of words that repeat with a fixed period, such as a line said over and over.

Squares, passages that stand twice in a row, are found in the suffix array of a text. Two
suffixes ``d`` words apart that agree in exactly ``d`` words start the last square of a run.
They lie on different sides of a boundary of depth ``d`` in the array, so it is enough to
look, for each suffix on the smaller side of each boundary, whether the suffix ``d`` words
before or after it lies on the other. Such a square is then rotated to the left while it
still matches, which gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.tables import id_and_text, map_batches, text_blocks
from starforge.llm.words import BASE, gram_hashes, mix, word_bounds, word_hashes

#: A run has at least so many words, and repeats its period at least so often.
LEAST_WORDS, LEAST_TURNS = 6, 4
#: Within every such run, each passage of five words occurs twice.
GRAM = 5
RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def repeated_stretches(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """True for words of passages of ``GRAM`` words that occur twice in their text; no other
    word can be in a run."""
    inside = np.zeros(len(words), bool)
    grams = gram_hashes(words, GRAM)
    grams += text[:len(grams)].astype(np.uint64) * np.uint64(BASE)
    at = np.flatnonzero(text[:len(grams)] == text[GRAM - 1:])
    order = at[np.argsort(grams[at])]
    twice = grams[order[1:]] == grams[order[:-1]]
    found = np.concatenate([order[1:][twice], order[:-1][twice]])
    for step in range(GRAM):
        inside[found + step] = True
    return inside


def ranks_by_prefix(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until no two are equal.

    A rank is the place of the first suffix of its group, so only tied groups are sorted anew.
    The last symbol of the text occurs once.
    """
    _, rank, count = np.unique(symbols, return_inverse=True, return_counts=True)
    rank = (np.cumsum(count) - count)[rank]
    tied = np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
    ranks, width = [rank], 1
    while len(tied):
        # A tied suffix has no unique symbol among its first ones, so it goes on past them.
        low, high = rank[tied + width], rank[tied]
        order = np.lexsort((low, high))
        tied, low, high = tied[order], low[order], high[order]
        place = np.arange(len(tied))
        new_group = np.concatenate([[True], high[1:] != high[:-1]])
        place = high + place - np.maximum.accumulate(np.where(new_group, place, 0))
        new = new_group | np.concatenate([[True], low[1:] != low[:-1]])
        first = np.maximum.accumulate(np.where(new, place, 0))
        rank = rank.copy()
        rank[tied] = first
        ranks.append(rank)
        alone = new & np.concatenate([new[1:], [True]])
        tied, width = tied[~alone], width * 2
    return ranks


def boundaries(depth: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place in the suffix array, the interval of suffixes that share its depth: from
    the last smaller or equal depth before it, to the next smaller one."""
    first, last, open_ = [0] * len(depth), [len(depth)] * len(depth), []
    for j, d in enumerate(depth):
        while open_ and depth[open_[-1]] > d:
            last[open_.pop()] = j
        first[j] = open_[-1] if open_ else 0
        open_.append(j)
    return np.array(first), np.array(last)


def last_squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that does not match when moved on by one word."""
    place = ranks[-1]
    suffixes = np.empty_like(place)
    suffixes[place] = np.arange(len(place))
    depth = np.zeros(len(place), np.int64)
    one, other = suffixes[:-1], suffixes[1:]
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][one + depth[1:]] == ranks[level][other + depth[1:]]
        depth[1:] += same << level
    first, last = boundaries(depth.tolist())
    at = np.flatnonzero(depth)
    left, right = at - first[at], last[at] - at
    size = np.minimum(left, right)
    start = np.where(left <= right, first[at], at)
    which = np.repeat(np.arange(len(at)), size)
    member = suffixes[start[which] + np.arange(len(which)) - (np.cumsum(size) - size)[which]]
    d = depth[at][which]
    from_, to = np.where(left <= right, at, first[at])[which], np.where(left <= right, last[at], at)[which]
    found = []
    for partner, begin in ((member + d, member), (member - d, member - d)):
        partner_place = place[np.clip(partner, 0, len(place) - 1)]
        hit = (partner >= 0) & (partner < len(place)) & (from_ <= partner_place) & (partner_place < to)
        found.append((begin[hit], d[hit]))
    return np.concatenate([found[0][0], found[1][0]]), np.concatenate([found[0][1], found[1][1]])


def runs_of(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of the runs in a text whose last symbol occurs once."""
    ranks = ranks_by_prefix(symbols)
    square, period = last_squares(ranks)
    start = square.copy()
    for level in range(len(ranks) - 1, -1, -1):
        before = start - (1 << level)
        ok = before >= 0
        ok[ok] = ranks[level][before[ok]] == ranks[level][before[ok] + period[ok]]
        start[ok] = before[ok]
    length = square + 2 * period - start
    long = length >= np.maximum(LEAST_WORDS, LEAST_TURNS * period)
    start, length, period = start[long], length[long], period[long]
    # Multiples of a period give the same run again.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    return start[new], length[new], period[new]


def block_runs(data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Runs (start, length, period) of the texts of a block, by text; sorted."""
    starts, ends = word_bounds(data, offsets)
    if len(starts) < LEAST_WORDS:
        return {}
    words = word_hashes(data, starts, ends)
    text = np.searchsorted(offsets, starts, side="right") - 1
    at = np.flatnonzero(repeated_stretches(words, text))
    if not len(at):
        return {}
    # Equal words count as equal within one text only; a symbol of its own ends each stretch.
    symbols = np.unique(mix(words[at] + text[at].astype(np.uint64) * np.uint64(BASE)), return_inverse=True)[1]
    cut = np.flatnonzero(np.append((np.diff(at) > 1) | (np.diff(text[at]) > 0), True)) + 1
    symbols = np.insert(symbols + len(cut), cut, np.arange(len(cut)))
    at = np.insert(at, cut, -1)
    first_word = np.searchsorted(starts, offsets[:-1])
    found: dict[int, list[tuple[int, int, int]]] = {}
    for start, length, period in zip(*(column.tolist() for column in runs_of(symbols))):
        word = int(at[start])
        found.setdefault(int(text[word]), []).append((word - int(first_word[text[word]]), length, period))
    return {i: sorted(runs, key=lambda run: (run[0], run[2])) for i, runs in found.items()}


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without what any run repeats after its first period."""
    out, upto = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        if start > upto:
            out += words[upto:start]
        upto = max(upto, end)
    return out + words[upto:]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find runs of repeated words and cut each down to its first period.

    Words are what stands between blanks. A run is a stretch of at least six words that
    repeats its smallest period at least four times, and that no neighbouring word continues.
    Returns one row per input row: ``doc_id``, ``runs`` (word number of the start, length and
    period in words, by start and period) and ``collapsed``, the remaining words joined by
    blanks. Null and empty texts have no runs and stay empty; repeated rows each have a
    result. A text is worked on as a whole, in memory of about 300 times its repeated words.
    Within a text, words are told apart by 64-bit hashes.
    """
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, data, offsets in text_blocks(batch.column("text")):
            found, whole = block_runs(data, offsets), data.tobytes()
            runs, texts = [], []
            for i in range(len(offsets) - 1):
                words = whole[offsets[i]:offsets[i + 1]].split()
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found.get(i, [])])
                texts.append(b" ".join(collapsed(words, found[i]) if i in found else words))
            yield pa.record_batch({"doc_id": batch.column("doc_id").slice(first, len(texts)),
                                   "runs": pa.array(runs, RUN_TYPE), "collapsed": pa.array(texts, pa.binary()).cast(pa.string())})

    return map_batches(id_and_text(docs), work, RUNS)


RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: ``n_runs``, the run that repeats most often (``start``, ``length``,
    ``period``, ``exponent_milli``; the first and shortest of equals), and digests of all runs
    and of the collapsed text."""
    better = "r.length * best.period > best.length * r.period"
    best = F.expr(f"aggregate(runs, get(runs, 0), (best, r) -> if({better}, r, best))")
    lines = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))")
    return periodic_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                                      F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
