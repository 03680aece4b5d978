"""Token ids of documents in compact binary files, written and read by the executors.

A file holds whole documents in ascending ``doc_id`` order:

* 4 bytes magic, then five 8-byte little-endian counts: distinct ids, documents, tokens,
  control bytes and data bytes;
* the distinct ids, most frequent first, 4 bytes each: an id's place is its rank;
* the number of tokens of each document, 8 bytes each, and its doc_id, 8 bytes each,
  followed by one byte per document that is 1 where doc_id is null;
* control bytes: 4 tokens each, 2 bits per token, the number of rank bytes less one;
* data bytes: the ranks, little-endian, with no padding.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.tables import id_and_text, map_batches, read_documents, staged
from starforge.session import new_run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
MAGIC = b"TOK1"
END_ID = 2
FILE_TOKENS = 2_000_000
CACHED_WORDS = 150_000


class WordTokenizer:
    """Encodes whole texts word by word, asking the library once for each new word.

    The vocabulary drops white space and never joins across it, so a text's ids are those
    of its blank-separated words in order.
    """

    def __init__(self, spec: str) -> None:
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.cache: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> np.ndarray:
        words = text.split(" ")
        known = self.cache.get
        coded = [known(w) for w in words]
        if None in coded:
            new = list({w for w, c in zip(words, coded) if c is None})
            if len(self.cache) + len(new) > CACHED_WORDS:
                self.cache = {"": b""}
            found = {w: np.array(e.ids, np.uint32).tobytes()
                     for w, e in zip(new, self.library.encode_batch_fast(new, add_special_tokens=False))}
            self.cache.update(found)
            coded = [found[w] if c is None else c for w, c in zip(words, coded)]
        return np.frombuffer(b"".join(coded), np.uint32)


@functools.lru_cache(maxsize=2)
def tokenizer_for(spec: str) -> WordTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(spec)


def pack(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """One file's bytes."""
    ids = np.concatenate(documents) if documents else np.zeros(0, np.uint32)
    count = np.bincount(ids)
    by_rank = np.argsort(-count, kind="stable")[:np.count_nonzero(count)]
    rank = np.zeros(len(count), np.uint32)
    rank[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    ranks = rank[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    padded[:len(ids)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    counts = np.array([len(by_rank), len(documents), len(ids), len(control), len(data)], "<u8")
    return b"".join([MAGIC, counts.tobytes(), by_rank.astype("<u4").tobytes(),
                     np.array([len(d) for d in documents], "<u8").tobytes(),
                     np.array([0 if i is None else i for i in doc_ids], "<i8").tobytes(),
                     np.array([i is None for i in doc_ids], np.uint8).tobytes(), control.tobytes(), data.tobytes()])


#: For each control byte, the lengths of its four ranks.
CONTROL_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def unpack(content: bytes) -> tuple[list[int | None], list[np.ndarray]]:
    """Documents and their ids from one file's bytes."""
    if content[:4] != MAGIC:
        raise ValueError("not a token file")
    n_ids, n_docs, n_tokens, n_control, n_data = np.frombuffer(content, "<u8", 5, 4).tolist()
    at = 4 + 40

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(content, kind, count, at)
        at += out.nbytes
        return out

    by_rank, lengths, doc_ids, missing = take("<u4", n_ids), take("<u8", n_docs), take("<i8", n_docs), take("u1", n_docs)
    size = CONTROL_LENGTHS[take("u1", n_control)].reshape(-1)[:n_tokens]
    data = np.concatenate([take("u1", n_data), np.zeros(3, np.uint8)])
    start = np.cumsum(size) - size
    ranks = data[start].astype(np.uint32)
    for i in (1, 2, 3):
        longer = np.flatnonzero(size > i)
        ranks[longer] |= data[start[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    ids = by_rank[ranks] if n_tokens else np.zeros(0, np.uint32)
    documents = np.split(ids, np.cumsum(lengths.astype(np.int64))[:-1]) if n_docs else []
    return [None if m else i for i, m in zip(doc_ids.tolist(), missing.tolist())], documents


def write_token_files(docs: DataFrame, folder: str, spec: str, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode every document, end it with id 2, and write token files into ``folder``.

    Documents are spread by ranges of ``doc_id``; each task writes its range in order,
    starting a new file after ``file_tokens`` tokens. File names are unique to an attempt,
    and only files that a finished task reported count, so a lost executor leaves no
    partial result. Null texts hold only the end id. Returns one row per file: ``part``,
    ``file`` (number within the part), ``path``, ``n_docs``, ``n_tokens``.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        coder, part, number = tokenizer_for(spec), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        documents: list[np.ndarray] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal number, doc_ids, documents, held
            path = f"{base}/{part:06d}-{number:06d}-{uuid.uuid4().hex}.tok"
            with store.open_output_stream(path) as out:
                out.write(pack(doc_ids, documents))
            row = {"part": [part], "file": [number], "path": [path.rsplit("/", 1)[1]], "n_docs": [len(documents)], "n_tokens": [held]}
            number, doc_ids, documents, held = number + 1, [], [], 0
            return pa.RecordBatch.from_pydict(row, schema=pa.schema([
                ("part", pa.int32()), ("file", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                doc_ids.append(doc_id.as_py())
                documents.append(np.append(coder.encode(text.as_py()), np.uint32(END_ID)))
                held += len(documents[-1])
                if held >= file_tokens:
                    yield flush()
        if documents:
            yield flush()

    spark = docs.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    ordered = id_and_text(docs).repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first(), "text")
    return staged(ordered.mapInArrow(write, "part int, file int, path string, n_docs long, n_tokens long"), "token-files")


def read_token_files(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Documents of token files in order: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids`` as 4-byte little-endian integers."""
    files = manifest.orderBy("part", "file").select("path", "n_tokens").toPandas()
    starts = spark.createDataFrame(list(zip(files["path"].tolist(), (files["n_tokens"].cumsum() - files["n_tokens"]).tolist())),
                                   "path string, first long")

    def read(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for content, first in zip(batch.column("content"), batch.column("first").to_pylist()):
            doc_ids, documents = unpack(content.as_py())
            lengths = np.array([len(d) for d in documents], np.int64)
            yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(first + np.cumsum(lengths) - lengths),
                                   "ids": pa.array([d.astype("<u4").tobytes() for d in documents], pa.binary())})

    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.tok").load(folder)
    found = found.select(F.element_at(F.split("path", "/"), -1).alias("path"), "content")
    return map_batches(found.join(starts, "path").select("content", "first"), read,
                       "doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read the files back, and list what they hold."""
    spec = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text()
    folder = new_run_folder(spark, "tokens")
    folder = folder if ":/" in folder else f"file://{folder}"
    manifest = write_token_files(read_documents(spark, data_dir), folder, spec)
    crc = F.arrow_udf(lambda ids: pa.array([zlib.crc32(i.as_py()) for i in ids], pa.int64()), "long")
    return read_token_files(spark, folder, manifest).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), crc("ids").alias("ids_crc32"))
