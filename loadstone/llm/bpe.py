"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: a text is cut into halves down to short leaves, the
leaves are encoded, and neighbours are joined upwards. Tokens can differ from
those of the whole text only around the cut, so a join re-encodes a window
around it that grows outwards to the nearest stable places. A place is stable
where a space or line break follows a character that is no white space: the
split pattern has no match across it, and no match on either side depends on
what lies on the other, so all tokens outside the window are final. Decoding
concatenates up the same kind of tree.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.sources.tables import read_table
from loadstone.workspace import ship_package

# How a text is split before merging; belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 4096
_ROWS = 256


class TreeCodec:
    """Encoder and decoder of one vocabulary, given as a rank file's bytes."""

    def __init__(self, rank_file: bytes, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self._leaf = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self._leaf_chars:
            return self._leaf(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end,
                          self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, cut: int, end: int, left: list[int], right: list[int]) -> list[int]:
        first, last = _stable_before(text, start, cut), _stable_after(text, cut, end)
        if first < cut or last > cut:
            dropped = self._tokens_of(len(text[first:cut].encode()), reversed(left))
            del left[len(left) - dropped:]
            right = right[self._tokens_of(len(text[cut:last].encode()), right):]
            left += self._leaf(text[first:last])
        left += right
        return left

    def _tokens_of(self, size: int, tokens) -> int:
        """How many of the leading tokens make up ``size`` bytes."""
        count = 0
        for token in tokens:
            if size <= 0:
                break
            size -= len(self._bytes[token])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._leaf_chars:
            return b"".join([self._bytes[i] for i in ids])
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _is_stable(text: str, at: int) -> bool:
    return text[at] in " \n" and not text[at - 1].isspace()


def _stable_before(text: str, start: int, cut: int) -> int:
    """The last stable place up to ``cut``, or ``start`` where there is none."""
    while cut > start and not _is_stable(text, cut):
        cut -= 1
    return cut


def _stable_after(text: str, cut: int, end: int) -> int:
    while cut < end and not _is_stable(text, cut):
        cut += 1
    return cut


@functools.cache
def _codec(rank_file: bytes) -> TreeCodec:
    return TreeCodec(rank_file)


def _read_ranks(docs: DataFrame, path: str | None) -> Broadcast:
    """The vocabulary (under a megabyte), shared with all tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Takes ``doc_id`` and ``text`` and returns one row per input row:
    ``doc_id``, ``n_tokens`` and ``ids``, the ids as little-endian unsigned
    32-bit integers. Null and empty texts have no tokens; other columns play no
    part. ``rank_file`` defaults to the byte-level vocabulary in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    ship_package(docs.sparkSession)
    ranks = _read_ranks(docs, rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS)
                ids = [np.array(codec.encode(text or ""), dtype="<u4") for text in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(map(len, ids), pa.int64()),
                     pa.array([x.tobytes() for x in ids], pa.binary())], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary")


def decode_texts(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The bytes that the ids of ``encode_texts`` stand for.

    Adds ``decoded`` to ``doc_id``, ``n_tokens`` and ``ids``; null ids decode to
    no bytes.
    """
    ship_package(encoded.sparkSession)
    ranks = _read_ranks(encoded, rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS)
                texts = [codec.decode(np.frombuffer(ids or b"", dtype="<u4").tolist())
                         for ids in rows["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(texts, pa.binary())], ["doc_id", "n_tokens", "ids", "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        decode, "doc_id long, n_tokens long, ids binary, decoded binary")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: token count, digest of the ids and digest of the bytes
    they decode to."""
    decoded = decode_texts(encode_texts(read_table(spark, tables_dir, "documents")))
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
