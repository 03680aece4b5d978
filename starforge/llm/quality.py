"""Quality of texts by a factorisation machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.features import STRUCTURE, Adam, blocks, bucket, labelled_sample, sample_features, sigmoid
from starforge.llm.tables import id_and_text, map_batches, read_documents

MOST_LABELLED = 16_000
FACTORS = 6
WORD_BUCKETS = 1 << 16
#: Each structure number falls into one of so many steps; every step is a feature.
STEPS = 24
N_FEATURES = WORD_BUCKETS + len(STRUCTURE) * STEPS
ACCEPT = 0.7


def held_out(doc_id: Column) -> Column:
    """Documents that training never sees: a quarter, by checksum of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def structure_features(structure: np.ndarray) -> np.ndarray:
    step = np.minimum((np.sqrt(np.clip(structure, 0, 1)) * STEPS).astype(np.int64), STEPS - 1)
    return WORD_BUCKETS + np.arange(len(STRUCTURE)) * STEPS + step


class FactorisationMachine:
    """Bias, linear weights and one vector per feature; a pair of features interacts by the
    product of its vectors. The sum over all pairs is half of (square of sums less sum of
    squares), so a text costs time in proportion to its features."""

    def __init__(self, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.bias = np.zeros(1, np.float32)
        self.linear = np.zeros(N_FEATURES, np.float32)
        self.factors = random.normal(0, 0.05, (N_FEATURES, FACTORS)).astype(np.float32)

    def score(self, n: int, text: np.ndarray, feature: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logits of ``n`` texts, and the vector sums that a training step needs again."""
        vectors = self.factors[feature] * value[:, None]
        sums = np.stack([np.bincount(text, v, minlength=n) for v in vectors.T], 1)
        squares = np.bincount(text, np.einsum("ij,ij->i", vectors, vectors), minlength=n)
        linear = np.bincount(text, self.linear[feature] * value, minlength=n)
        return self.bias[0] + linear + 0.5 * ((sums ** 2).sum(1) - squares), sums

    def fit(self, y: np.ndarray, text: np.ndarray, feature: np.ndarray, value: np.ndarray, epochs: int = 12, batch: int = 512) -> None:
        adam = Adam([self.bias, self.linear, self.factors], 0.01)
        ends = np.searchsorted(text, np.arange(0, len(y) + batch, batch))
        order = np.random.default_rng(11)
        for _ in range(epochs):
            for b in order.permutation(len(ends) - 1):
                rows = slice(ends[b], ends[b + 1])
                t, f, x = text[rows] - b * batch, feature[rows], value[rows]
                part = y[b * batch:(b + 1) * batch]
                logits, sums = self.score(len(part), t, f, x)
                error = ((sigmoid(logits) - part) / len(part)).astype(np.float32)
                each = error[t] * x
                pull = each[:, None] * (sums[t] - self.factors[f] * x[:, None])
                factors = np.stack([np.bincount(f, p, minlength=N_FEATURES) for p in pull.T], 1)
                linear = np.bincount(f, each, minlength=N_FEATURES)
                adam.update([np.array([error.sum()]), linear + 1e-5 * self.linear, factors + 1e-5 * self.factors])


def machine_input(n: int, text: np.ndarray, words: np.ndarray, structure: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, feature and value of every feature: words share one unit of length per text."""
    count = np.maximum(np.bincount(text, minlength=n), 1)
    shape = structure_features(structure)
    texts = np.concatenate([text, np.repeat(np.arange(n), shape.shape[1])])
    features = np.concatenate([words % WORD_BUCKETS, shape.reshape(-1)])
    values = np.concatenate([1 / np.sqrt(count[text]), np.ones(shape.size)]).astype(np.float32)
    order = np.argsort(texts, kind="stable")
    return texts[order], features[order], values[order]


def train_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> FactorisationMachine:
    """Fit on at most ``most`` labelled documents outside the held-out quarter."""
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = sample_features(labelled_sample(docs, known, ~held_out(F.col("doc_id")), most), ["quality"], prefixes=False)
    machine, n = FactorisationMachine(), len(sample["labels"])
    if n:
        machine.fit(sample["labels"][:, 0], *machine_input(n, sample["text"], sample["feature"], sample["structure"]))
    return machine


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text, empty and null ones too."""
    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column("text")):
            words = bucket(block.distinct_word).astype(np.int64)
            logits, _ = machine.score(block.n_texts, *machine_input(block.n_texts, block.distinct_text, words, block.structure))
            yield pa.record_batch({"doc_id": batch.column("doc_id")[block.first:block.first + block.n_texts],
                                   "score": pa.array(sigmoid(logits))})
    return map_batches(id_and_text(docs), score, "doc_id long, score double")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: quality score, decision, and whether training could have seen it."""
    docs = read_documents(spark, data_dir)
    machine = train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, machine).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
