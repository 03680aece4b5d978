"""How the text operators read documents, stage tables and walk texts in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.session import new_run_folder, shared_root

FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BLOCK_BYTES = 1 << 20
BATCH_ROWS = 2000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, so no other column can clash; a null text is empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def with_text_key(docs: DataFrame) -> DataFrame:
    """Adds ``text_key``. With ``doc_id`` it tells rows apart that share an id; rows equal
    in both have equal results, so joining on the two columns is safe."""
    return docs.withColumn("text_key", F.xxhash64("text"))


def same_row(left: DataFrame, right: DataFrame):
    """Join condition on ``doc_id`` (null equals null) and ``text_key``."""
    return (left["text_key"] == right["text_key"]) & left["doc_id"].eqNullSafe(right["doc_id"])


def packed_rows(docs: DataFrame) -> DataFrame:
    """The whole row as one column ``row`` beside ``doc_id`` and ``text_key``, so that a join
    or a filter cannot confuse the caller's columns with its own."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_key"))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by ``doc_id`` and ``text_key``."""
    rows = packed_rows(docs)
    return rows.join(kept, same_row(rows, kept), "left_semi")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once into the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor. The shuffle files behind
    the table are dropped as soon as it is written, and the table itself when the
    session's JVM ends.
    """
    spark = df.sparkSession
    shared_root(spark)
    path = new_run_folder(spark, purpose)
    before = spark.conf.get(FILE_CLEANUP, "false")
    spark.conf.set(FILE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FILE_CLEANUP, before)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow`` for a function of one record batch of at most ``BATCH_ROWS`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                yield from work(batch.slice(at, BATCH_ROWS))
    return df.mapInArrow(run, schema)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in blocks of about ``limit`` bytes: (first row, UTF-8 bytes, offsets).

    A text longer than the limit is a block of its own. The column has no nulls.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last
