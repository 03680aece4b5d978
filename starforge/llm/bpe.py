"""Byte-level byte-pair encoding and decoding of text columns with a public vocabulary."""

from __future__ import annotations

import functools
import heapq
import json
import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import id_and_text, read_documents

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How the vocabulary's publishers split text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A blank between other white space belongs to no chunk of its own.
LOOSE_BLANK = regex.compile(r"\s (?:\s|$)")
CACHED_CHUNKS = 600_000
DECODED_AT_ONCE = 1 << 18
#: Pairs of ids, and ranks with positions, are packed into one integer each.
ID_BITS, POSITION_BITS = 24, 32
POSITION_MASK = (1 << POSITION_BITS) - 1


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class BytePairs:
    """Encoder and decoder for one vocabulary file's JSON text."""

    def __init__(self, spec: str) -> None:
        loaded = json.loads(spec)
        vocabulary: dict[str, int] = loaded["model"]["vocab"]
        symbols = byte_symbols()
        to_byte = {s: b for b, s in enumerate(symbols)}
        self.byte_ids = [vocabulary[s] for s in symbols]
        merges = [tuple(merge) for merge in loaded["model"]["merges"]]
        self.entries = {vocabulary[a] << ID_BITS | vocabulary[b]: rank << POSITION_BITS for rank, (a, b) in enumerate(merges)}
        self.merged = [vocabulary[a + b] for a, b in merges]
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.strings = {i: bytes(to_byte[c] for c in token) for token, i in vocabulary.items()}
        self.strings |= {i: token.encode() for token, i in self.special.items()}
        known = [self.strings.get(i, b"") for i in range(max(self.strings) + 1)]
        self.size = np.array([*map(len, known)])
        self.start = np.cumsum(self.size) - self.size
        self.flat = np.frombuffer(b"".join(known), np.uint8)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbours, lowest rank first and leftmost among equals.

        Symbols form a doubly linked list. An entry of the queue holds a rank and a position;
        when the pair there no longer has that rank, the entry is stale and skipped. Symbols
        merged into their left neighbour become -1.
        """
        ids = [self.byte_ids[b] for b in piece]
        n = len(ids)
        entry_of, push, pop, merged = self.entries.get, heapq.heappush, heapq.heappop, self.merged
        #: What the queue must say of the pair that starts at each position for it to be merged.
        current = [entry_of(a << ID_BITS | b, -1) for a, b in zip(ids, ids[1:])]
        queue = [entry | at for at, entry in enumerate(current) if entry >= 0]
        if not queue:
            return ids
        heapq.heapify(queue)
        current.append(-1)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while queue:
            entry = pop(queue)
            left = entry & POSITION_MASK
            if current[left] != entry - left:
                continue
            right = after[left]
            ids[left] = both = merged[entry >> POSITION_BITS]
            ids[right] = current[right] = -1
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                current[left] = entry = entry_of(both << ID_BITS | ids[following], -1)
                if entry >= 0:
                    push(queue, entry | left)
            else:
                current[left] = -1
            if (previous := before[left]) >= 0:
                current[previous] = entry = entry_of(ids[previous] << ID_BITS | both, -1)
                if entry >= 0:
                    push(queue, entry | previous)
        return [i for i in ids if i >= 0]

    def _remember(self, text: str, ids: bytes) -> bytes:
        if len(text) < 64:
            if len(self.cache) >= CACHED_CHUNKS:
                self.cache.clear()
            self.cache[text] = ids
        return ids

    def _chunk(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha()):
            return self._remember(chunk, array("i", self.merge(chunk.encode())).tobytes())
        pieces = PIECES.findall(chunk)
        coded = [self.cache.get(p) or self._remember(p, array("i", self.merge(p.encode())).tobytes()) for p in pieces]
        return coded[0] if len(pieces) == 1 else self._remember(chunk, b"".join(coded))

    def _plain(self, text: str) -> bytes:
        """Encode text without special tokens. Pieces never reach across a single blank
        except as their first character, so chunks cut before blanks encode alone."""
        if not text:
            return b""
        if LOOSE_BLANK.search(text):
            chunks = PIECES.findall(text)
        else:
            first, *rest = text.split(" ")
            chunks = [first, *[" " + c for c in rest]]
        known = self.cache.get
        return b"".join([known(c) or self._chunk(c) for c in chunks])

    def encode(self, text: str) -> np.ndarray:
        """Token ids; the strings of special tokens become their ids."""
        special = any(token in text for token in self.special)
        parts = self.special_split.split(text) if special else [text]
        if len(parts) == 1:
            return np.frombuffer(self._plain(text), np.int32)
        return np.frombuffer(b"".join(array("i", [self.special[p]]).tobytes() if p in self.special else self._plain(p)
                                      for p in parts), np.int32)

    def decode(self, ids: list[int]) -> str:
        """Concatenate the ids' vocabulary strings; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")

    def decode_all(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Decode many texts, whose ids stand in a row and end at ``ends``, as ``decode`` does."""
        parts = [np.zeros(0, np.uint8)]
        for at in range(0, len(ids), DECODED_AT_ONCE):
            some = ids[at:at + DECODED_AT_ONCE]
            size = self.size[some]
            reached = np.cumsum(size)
            parts.append(self.flat[np.repeat(self.start[some] - reached + size, size) + np.arange(reached[-1])])
        offsets = np.concatenate([[0], np.cumsum(self.size[ids])])[np.concatenate([[0], ends])]
        texts = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(parts))])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # some ids end within a character
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@functools.lru_cache(maxsize=2)
def coder_for(spec: str) -> BytePairs:
    """One coder per worker process, so that its cache serves all tasks there."""
    return BytePairs(spec)


def encoder(spec: str) -> Callable[[Column], Column]:
    """Column function: text to token ids. Null and empty texts give no ids."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = coder_for(spec)
        ids = [coder.encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))
    return encode


def decoder(spec: str) -> Callable[[Column], Column]:
    """Column function: token ids to text. No ids give an empty text."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        return coder_for(spec).decode_all(ids.flatten().to_numpy(zero_copy_only=False), ends)
    return decode


def read_vocabulary(file: str | None = None) -> str:
    """JSON text of a tokenizer file; by default the one in the folder ``TOKENIZER_DIR``."""
    return Path(file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text()


def encode_and_decode(docs: DataFrame, spec: str) -> DataFrame:
    """Adds ``token_ids`` and ``decoded_text`` to the documents (replacing such columns)."""
    coded = docs.withColumn("token_ids", encoder(spec)(F.col("text")))
    return coded.withColumn("decoded_text", decoder(spec)(F.col("token_ids")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the decoded text."""
    coded = encode_and_decode(id_and_text(read_documents(spark, data_dir)), read_vocabulary())
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded_text", 256).alias("decoded_sha256"))
