"""Cleans a corpus and encodes it for training: five stages, each a table from the last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm.bpe import encode_and_decode, read_vocabulary
from starforge.llm.decontaminate import remove_benchmark_passages
from starforge.llm.exact_dedup import without_exact_duplicates
from starforge.llm.near_dedup import without_near_duplicates
from starforge.llm.tables import read_documents, staged
from starforge.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return remove_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds ``token_ids`` and ``decoded_text``, which equals the text."""
    return encode_and_decode(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each on the written table of the one before."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
