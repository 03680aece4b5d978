"""Log probability of documents under a language model learnt from the corpus itself.

A word's probability is that of its class, given the words before it, times its own within
the class. The class is the word's first subword; a causal self-attention model predicts it.
Within the class, smoothed corpus counts decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.attention import CONTEXT, Attention, score_sequences
from starforge.llm.bpe import coder_for, read_vocabulary
from starforge.llm.tables import id_and_text, map_batches, read_documents, staged
from starforge.llm.words import LOWER

#: Classes: the most frequent first subwords, one for all others, one for the end of a text.
N_CLASSES = 96
OTHER, END = 0, N_CLASSES - 1
#: Counts of so many words travel with the tasks; all others are looked up by a join.
HEAD_WORDS = 50_000
LONGEST_SUBWORD = 8
SMOOTHING = 0.1
ROUNDS = 4
LOWER_BYTES = LOWER.tobytes()


def held_out(doc_id: Column) -> Column:
    """Documents that nothing is learnt from: a tenth, by checksum of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LOWER_BYTES).split()


class Subwords:
    """Finds a word's first subword: the longest vocabulary string it starts with."""

    def __init__(self, spec: str) -> None:
        self.ids = {s: i for i, s in coder_for(spec).strings.items() if len(s) <= LONGEST_SUBWORD}

    def first(self, word: bytes) -> int:
        for size in range(LONGEST_SUBWORD, 0, -1):
            if (found := self.ids.get(word[:size])) is not None:
                return found
        raise ValueError("the vocabulary lacks a byte")


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts, added up within each batch first."""
    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for text in batch.column("text").cast(pa.binary()):
            counts.update(words_of(text.as_py()))
        yield pa.record_batch({"word": pa.array(list(counts), pa.binary()), "count": pa.array(list(counts.values()), pa.int64())})
    return map_batches(texts.select("text"), count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


class LanguageModel:
    """What every task needs: tables of bounded size, whatever the size of the corpus.

    ``subwords`` lists for each first subword how many words and distinct words begin so.
    """

    def __init__(self, spec: str, head: dict[bytes, int], n_texts: int, subwords: list[tuple[int, int, int]]) -> None:
        self.spec, self.head, self.ends = spec, head, n_texts
        likely = sorted(subwords, key=lambda s: (-s[1], s[0]))[:N_CLASSES - 2]
        self.class_of = {subword: 1 + i for i, (subword, _, _) in enumerate(likely)}
        words, distinct = np.zeros(N_CLASSES), np.zeros(N_CLASSES)
        for subword, n, different in subwords:
            words[self.class_of.get(subword, OTHER)] += n
            distinct[self.class_of.get(subword, OTHER)] += different
        words[END], distinct[END] = n_texts, n_texts > 0
        self.total = int(words.sum())
        #: Log10 of what a smoothed count is divided by, among all tokens and in each class.
        self.log_total = np.log10(self.total + SMOOTHING * (distinct.sum() + 1))
        self.log_class = np.log10(words + SMOOTHING * (distinct + 1))
        self.attention = Attention.untrained((words + 1) / (words.sum() + N_CLASSES))
        self.finder: Subwords | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"finder": None}

    def word_class(self, word: bytes) -> int:
        if self.finder is None:
            self.finder = Subwords(self.spec)
        return self.class_of.get(self.finder.first(word), OTHER)


def count_corpus(texts: DataFrame, spec: str) -> tuple[LanguageModel, DataFrame]:
    """Word counts of all texts as a table, and the model's tables derived from it."""
    counts = staged(word_counts(texts), "word-counts")

    def subwords(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        finder = Subwords(spec)
        first = pa.array([finder.first(w) for w in batch.column("word").to_pylist()], pa.int32())
        yield pa.record_batch({"subword": first, "count": batch.column("count")})

    subword = map_batches(counts, subwords, "subword int, count long").groupBy("subword").agg(F.sum("count"), F.count("*"))
    head = counts.orderBy(F.desc("count"), "word").limit(HEAD_WORDS).collect()
    return LanguageModel(spec, {bytes(r["word"]): r["count"] for r in head}, texts.count(), [tuple(r) for r in subword.collect()]), counts


def training_windows(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """All texts over their whole length, in consecutive windows: the classes ``before`` each
    token and its own as ``target``, which is -1 after the end. ``key`` spreads the windows
    of a text over tasks, ``turn`` over rounds."""
    def windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cached: dict[bytes, int] = {}
        for text, key in zip(batch.column("text").cast(pa.binary()), batch.column("key").to_pylist()):
            words = words_of(text.as_py())
            for word in set(words).difference(cached):
                cached[word] = model.word_class(word)
            count = len(words) // CONTEXT + 1
            target = np.full(count * CONTEXT, -1, np.int8)
            target[:len(words) + 1] = [*map(cached.get, words), END]
            before = np.concatenate([np.array([N_CLASSES], np.int8), np.maximum(target[:-1], 0)])
            ends, number = pa.array(np.arange(count + 1, dtype=np.int32) * CONTEXT), key + np.arange(count)
            yield pa.record_batch({"key": pa.array(number), "turn": pa.array((number % ROUNDS).astype(np.int32)),
                                   "before": pa.ListArray.from_arrays(ends, pa.array(before)),
                                   "target": pa.ListArray.from_arrays(ends, pa.array(target))})

    keyed = texts.select("text", F.expr("shiftrightunsigned(xxhash64(doc_id, text), 2)").alias("key"))
    return map_batches(keyed, windows, "key long, turn int, before array<tinyint>, target array<tinyint>")


def train_attention(texts: DataFrame, model: LanguageModel) -> None:
    """Train on every token of every text, in rounds over different windows.

    In a round each task trains its own copy on its windows; the copies are then averaged,
    weighted by their windows. Only the few thousand weights reach the driver.
    """
    table = staged(training_windows(texts, model).repartition("key").sortWithinPartitions("turn", "key"), "windows")
    for turn in range(ROUNDS):
        start = model.attention.flat

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = Attention(N_CLASSES, start.copy()), 0
            for batch in batches:
                before, target = (batch.column(c).flatten().to_numpy().astype(np.int64).reshape(-1, CONTEXT) for c in ("before", "target"))
                own.train(before, target)
                seen += len(before)
            if seen:
                yield pa.record_batch({"weights": pa.array([own.flat], pa.list_(pa.float32())), "seen": pa.array([seen], pa.int64())})

        copies = table.where(F.col("turn") == turn).select("before", "target").mapInArrow(learn, "weights array<float>, seen long")
        mean = copies.select("seen", F.posexplode("weights").alias("at", "weight")).groupBy("at").agg(
            (F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight")).orderBy("at").toPandas()
        if len(mean):
            model.attention = Attention(N_CLASSES, mean["weight"].to_numpy())


def score_documents(docs: DataFrame, spec: str) -> DataFrame:
    """Score every whole text with a model learnt from the texts that are not held out.

    Tokens are words between white space with A-Z in lower case, then one end. Returns one
    row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 by smoothed counts alone) and
    ``score`` (log10 by the model). Null and empty texts have only the end.
    """
    texts = id_and_text(docs)
    learnt = texts.where(~held_out(F.col("doc_id")))
    model, counts = count_corpus(learnt, spec)
    train_attention(learnt, model)
    head = {w: i for i, w in enumerate(model.head)}
    head_class = np.array([*map(model.word_class, model.head), OTHER])
    head_log = np.log10(np.array([*model.head.values(), 0]) + SMOOTHING)
    shared = docs.sparkSession.sparkContext.broadcast((model, head, head_class, head_log))

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        model, head, head_class, head_log = shared.value
        unknown, find, cached = len(head), head.get, {}
        classes, known, counted, tails = [], [], [], []
        for text in batch.column("text").cast(pa.binary()):
            words = words_of(text.as_py())
            ids = np.array([find(w, unknown) for w in words], np.int64)
            own, tail = head_class[ids], np.flatnonzero(ids == unknown)
            rare = [words[i] for i in tail.tolist()]
            for word in set(rare).difference(cached):
                cached[word] = model.word_class(word)
            own[tail] = [cached[w] for w in rare]
            classes.append(np.append(own, END))
            common = ids[ids != unknown]
            known.append(len(common) + (model.ends > 0))
            counted.append(head_log[common].sum() + np.log10(model.ends + SMOOTHING))
            tails.append(Counter(rare))
        lengths, every = np.array([*map(len, classes)]), np.concatenate(classes)
        context = score_sequences(model.attention, every, lengths) / np.log(10)
        inside = np.add.reduceat(model.log_class[every], np.cumsum(lengths) - lengths)
        rare_words = pa.StructArray.from_arrays([pa.array([w for t in tails for w in t], pa.binary()),
                                                 pa.array([n for t in tails for n in t.values()], pa.int64())], ["word", "n"])
        ends = pa.array(np.cumsum([0, *map(len, tails)]).astype(np.int32))
        yield pa.record_batch({
            "row": pa.array(np.random.default_rng().integers(0, 1 << 63, len(lengths))), "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array(lengths), "known": pa.array(known, pa.int64()), "counted": pa.array(counted, pa.float64()),
            "context": pa.array(context - inside), "tail": pa.ListArray.from_arrays(ends, rare_words)})

    # The row number is random but written before it is used, so a lost task cannot change it.
    scored = staged(map_batches(texts, score, "row long, doc_id long, n_tokens long, known long, counted double, "
                                              "context double, tail array<struct<word:binary,n:long>>"), "scored")
    count = F.coalesce("count", F.lit(0))
    tails = scored.select("row", F.inline("tail")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(count > 0, F.col("n")).otherwise(0)).alias("tail_known"),
        F.sum(F.col("n") * F.log10(count + SMOOTHING)).alias("tail_counted"))
    counted = F.col("counted") + F.coalesce("tail_counted", F.lit(0.0))
    return scored.drop("tail").join(tails, "row", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(model.log_total)).alias("base_score"), (counted + F.col("context")).alias("score"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, beside that of plain word counts."""
    return score_documents(read_documents(spark, data_dir), read_vocabulary())
