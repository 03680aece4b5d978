"""Toxicity by a chain of linear classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.features import (
    BUCKET_BITS,
    PREFIX_BYTES,
    Adam,
    blocks,
    bucket,
    labelled_sample,
    sample_features,
    sigmoid,
)
from starforge.llm.tables import id_and_text, keep_rows, map_batches, read_documents

#: The chain in order: what is plainly junk helps to judge what is toxic.
CATEGORIES = {"junk": "quality = 0", "toxic": "toxic = 1"}
MOST_LABELLED = 20_000
FOLDS = 4
#: A word or word start is a feature if chance explains its link to the category this badly.
LEAST_SURPRISE = 25.0
THRESHOLD = 0.5


@dataclass
class Link:
    """One linear model: structure and earlier probabilities, and words that matter."""

    dense: np.ndarray
    words: np.ndarray

    def logits(self, dense: np.ndarray, text: np.ndarray, feature: np.ndarray) -> np.ndarray:
        return dense @ self.dense + np.bincount(text, self.words[feature], minlength=len(dense))


def telling_features(text: np.ndarray, feature: np.ndarray, y: np.ndarray, learn: np.ndarray) -> np.ndarray:
    """Features that occur in documents of the category far more often than elsewhere."""
    size = 1 << BUCKET_BITS
    inside, everywhere = (np.bincount(feature[rows[text]], minlength=size) for rows in (learn & (y > 0), learn))
    rate = np.clip(y[learn].mean() if learn.any() else 0, 1e-6, 1 - 1e-6)
    share = inside / np.maximum(everywhere, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = 2 * (np.where(share > 0, inside * np.log(share / rate), 0)
                        + np.where(share < 1, (everywhere - inside) * np.log((1 - share) / (1 - rate)), 0))
    return (surprise >= LEAST_SURPRISE) & (share > rate)


def fit_link(dense: np.ndarray, text: np.ndarray, feature: np.ndarray, y: np.ndarray, learn: np.ndarray, steps: int = 300) -> Link:
    """Logistic regression on the rows marked in ``learn``; only telling words have weights."""
    telling = telling_features(text, feature, y, learn)
    use = telling[feature]
    text, local = text[use], (np.cumsum(telling) - 1)[feature[use]]
    link = [np.zeros(dense.shape[1]), np.zeros(int(telling.sum()))]
    adam = Adam(link, 0.1)
    for _ in range(steps):
        logits = dense @ link[0] + np.bincount(text, link[1][local], minlength=len(y))
        error = learn * (sigmoid(logits) - y) / max(np.count_nonzero(learn), 1)
        adam.update([dense.T @ error + 1e-5 * link[0], np.bincount(local, error[text], minlength=len(link[1])) + 1e-5 * link[1]])
    words = np.zeros(1 << BUCKET_BITS, np.float32)
    words[telling] = link[1]
    return Link(link[0], words)


def fit_chain(labels: np.ndarray, structure: np.ndarray, text: np.ndarray, feature: np.ndarray) -> list[Link]:
    """One link per label column. Later links learn from earlier probabilities that were
    predicted for documents the earlier model had not seen."""
    n = len(labels)
    dense = np.column_stack([np.ones(n), structure])
    fold, chain = np.arange(n) % FOLDS, []
    for k in range(labels.shape[1]):
        y = labels[:, k].astype(float)
        chain.append(fit_link(dense, text, feature, y, np.ones(n, bool)))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(n)
            for f in range(FOLDS):
                link = fit_link(dense, text, feature, y, fold != f)
                rows = link.words[feature] != 0
                unseen[fold == f] = sigmoid(link.logits(dense, text[rows], feature[rows]))[fold == f]
            dense = np.column_stack([dense, unseen])
    return chain


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> list[Link]:
    """Fit the chain on at most ``most`` labelled documents. Unlabelled categories, and a
    table without labels, give probabilities near one half or the base rate."""
    known = labels.where("quality is not null and toxic is not null").select(
        "doc_id", *[F.expr(f"cast({rule} as int)").alias(name) for name, rule in CATEGORIES.items()])
    sample = sample_features(labelled_sample(docs, known, F.lit(True), most), list(CATEGORIES), prefixes=True)
    return fit_chain(sample["labels"], sample["structure"], sample["text"], sample["feature"])


def score_toxicity(docs: DataFrame, chain: list[Link], threshold: float = THRESHOLD) -> DataFrame:
    """Probabilities of every category for every whole text.

    Returns one row per input row: ``doc_id``, ``text_key``, one column per category and
    ``rejected`` (the last category reaches ``threshold``). A null text is empty and an
    empty text holds nothing toxic.
    """
    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column("text")):
            hits = []
            used = np.any([link.words != 0 for link in chain], axis=0)
            for hashes in (block.words, *(block.prefixes(p) for p in PREFIX_BYTES)):
                feature = bucket(hashes, 64)
                at = np.flatnonzero(used[feature])
                hits.append(block.text_of_word[at] << BUCKET_BITS | feature[at])
            pairs = np.unique(np.concatenate(hits))
            text, feature = pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)
            dense = np.column_stack([np.ones(block.n_texts), block.structure])
            for link in chain:
                dense = np.column_stack([dense, sigmoid(link.logits(dense, text, feature))])
            found = dense[:, -len(chain):]
            found[np.bincount(block.text_of_word, minlength=block.n_texts) == 0, -1] = 0
            rows = slice(block.first, block.first + block.n_texts)
            yield pa.record_batch({"doc_id": batch.column("doc_id")[rows], "text_key": batch.column("text_key")[rows],
                                   **{name: pa.array(found[:, k]) for k, name in enumerate(CATEGORIES)}})

    names = ", ".join(f"{name} double" for name in CATEGORIES)
    scored = map_batches(id_and_text(docs).withColumn("text_key", F.xxhash64("text")), score,
                         f"doc_id long, text_key long, {names}")
    return scored.withColumn("rejected", F.col(list(CATEGORIES)[-1]) >= threshold)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the chain does not reject, all columns kept."""
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return keep_rows(docs, scored.where("not rejected").select("doc_id", "text_key")).select("row.*")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: probability of each category and whether it is toxic."""
    docs = read_documents(spark, data_dir)
    chain = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, chain).select(
        "doc_id", F.col("junk").alias("p_junk"), F.col("toxic").alias("p_toxic"), F.col("rejected").alias("toxic"))
