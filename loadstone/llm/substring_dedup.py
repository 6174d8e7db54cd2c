"""Removal of word passages that an earlier document already holds.

Every document is cut into non-overlapping reference blocks of seven words.
A passage of 13 words always holds one whole reference block of each document
it occurs in, so a block that some other document's rolling seven-word window
repeats is an anchor for every possible passage. Each anchor is then extended:
the 13-word windows around it are compared across documents, and overlapping
windows that repeat merge into maximal repeated passages.

Documents are spread over packs of a few megabytes by a hash of their id.
A pack asks about each distinct window once, however many of its documents
hold it, so a passage that a large share of all documents repeats costs one
entry for each pack. Hash lists travel packed, and each task holds one pack of
texts or one slice of the hash range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm.packing import (
    cut_by_high_bits, found_in, pack_flags, pack_sorted, unpack_flags, unpack_sorted)
from loadstone.llm.wordhash import sequence_hashes, starts_inside, word_hashes
from loadstone.sources.tables import read_table
from loadstone.workspace import ship_package

PACK_BYTES = 8 << 20
"""Text in a pack, on average."""
SLICE_BYTES = 24 << 20
"""Text whose windows make up one slice of the hash range, on average."""

_NO_ID = np.iinfo(np.int64).max


class _Pack:
    """The words of one pack, each with its document's place in id order."""

    def __init__(self, table: pa.Table):
        self.texts = [text or b"" for text in table["text"].to_pylist()]
        ids = table["doc_id"].fill_null(_NO_ID).to_numpy()
        self.words, self.counts = word_hashes(self.texts)
        _, rank = np.unique(ids, return_inverse=True)
        self.ids = ids
        self.rank = np.repeat(rank, self.counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start places and hashes of all windows inside a document."""
        places = np.flatnonzero(starts_inside(self.counts, length))
        return places, sequence_hashes(self.words, length)[places]


def _grouped(hashes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by hash, starts of equal runs, and each run's smallest rank."""
    order = np.argsort(hashes, kind="stable")
    in_order = hashes[order]
    starts = np.flatnonzero(np.concatenate(([True], in_order[1:] != in_order[:-1]))[:len(order)])
    lowest = np.minimum.reduceat(ranks[order], starts) if len(starts) else starts
    return order, starts, lowest


def _ask_blocks(window: int, slices: int):
    """Per pack: its distinct block-length windows, marked if one is a
    reference block and if several documents of the pack hold it."""
    block = (window + 1) // 2

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        pack = _Pack(table)
        places, hashes = pack.windows(block)
        first_word = np.repeat(np.cumsum(pack.counts) - pack.counts, pack.counts)
        ranks, is_block = pack.rank[places], (places - first_word[places]) % block == 0
        order, starts, lowest = _grouped(hashes, ranks)
        rows = []
        if len(starts):
            distinct = hashes[order][starts]
            several = np.maximum.reduceat(ranks[order], starts) > lowest
            blocks = np.logical_or.reduceat(is_block[order], starts)
            rows = [(part, pack_sorted(distinct[a:b]), pack_flags(blocks[a:b]), pack_flags(several[a:b]))
                    for part, a, b in cut_by_high_bits(distinct, slices)]
        return _asked(key, rows)

    return ask


_ASKED = "part int, pack long, hashes binary, blocks binary, several binary"
_TOLD = "pack long, hashes binary"


def _asked(key: tuple[pa.Scalar, ...], rows: list[tuple]) -> pa.Table:
    part, hashes, first, second = zip(*rows) if rows else ((), (), (), ())
    return pa.table({
        "part": pa.array(part, pa.int32()), "pack": pa.array([key[0].as_py()] * len(rows), pa.int64()),
        "hashes": pa.array(hashes, pa.binary()), "blocks": pa.array(first, pa.binary()),
        "several": pa.array(second, pa.binary())})


def _told(packs: list[int], hashes: list[bytes]) -> pa.Table:
    return pa.table({"pack": pa.array(packs, pa.int64()), "hashes": pa.array(hashes, pa.binary())})


def _find_anchors(table: pa.Table) -> pa.Table:
    """Per slice of the hash range: tell each pack which of its windows equal
    a reference block and occur in more than one document."""
    packs = table["pack"].to_pylist()
    lists = [unpack_sorted(x) for x in table["hashes"].to_pylist()]
    blocks = [unpack_flags(x, len(h)) for x, h in zip(table["blocks"].to_pylist(), lists)]
    several = [unpack_flags(x, len(h)) for x, h in zip(table["several"].to_pylist(), lists)]
    hashes = np.concatenate(lists)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    shared = np.diff(np.append(starts, len(hashes))) > 1
    shared |= np.logical_or.reduceat(np.concatenate(several)[order], starts)
    anchors = hashes[starts][shared & np.logical_or.reduceat(np.concatenate(blocks)[order], starts)]
    mine = [h[found_in(h, anchors)] for h in lists]
    return _told([p for p, h in zip(packs, mine) if len(h)], [pack_sorted(h) for h in mine if len(h)])


def _told_hashes(table: pa.Table) -> np.ndarray:
    lists = [unpack_sorted(x) for x in table["hashes"].to_pylist()]
    return np.sort(np.concatenate(lists)) if lists else np.empty(0, dtype=np.uint64)


def _ask_extensions(window: int, slices: int):
    """Per pack: the distinct windows that hold an anchor, each with the
    smallest document that has it."""
    block = (window + 1) // 2

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table, told: pa.Table) -> pa.Table:
        anchors = _told_hashes(told)
        if not len(anchors) or not table.num_rows:
            return _asked(key, [])
        pack = _Pack(table)
        places, hashes = pack.windows(block)
        hits = np.zeros(len(pack.words) + 1, dtype=np.int64)
        hits[places[found_in(hashes, anchors)] + 1] = 1
        hits = np.cumsum(hits)
        places, hashes = pack.windows(window)
        near = hits[places + window - block + 1] > hits[places]
        places, hashes = places[near], hashes[near]
        order, starts, lowest = _grouped(hashes, pack.rank[places])
        distinct, owner = hashes[order][starts], np.unique(pack.ids)[lowest]
        return _asked(key, [(part, pack_sorted(distinct[a:b]), owner[a:b].astype("<i8").tobytes(), b"")
                            for part, a, b in cut_by_high_bits(distinct, slices)])

    return ask


def _find_earlier(table: pa.Table) -> pa.Table:
    """Per slice of the hash range: tell each pack which of its windows also
    start in a smaller document of another pack."""
    packs = table["pack"].to_pylist()
    lists = [unpack_sorted(x) for x in table["hashes"].to_pylist()]
    owners = [np.frombuffer(x, dtype="<i8") for x in table["blocks"].to_pylist()]
    order, starts, lowest = _grouped(np.concatenate(lists), np.concatenate(owners))
    distinct = np.concatenate(lists)[order][starts]
    mine = [h[lowest[np.searchsorted(distinct, h)] < o] for h, o in zip(lists, owners)]
    return _told([p for p, h in zip(packs, mine) if len(h)], [pack_sorted(h) for h in mine if len(h)])


def _cut_out(window: int):
    """Per pack: drop the words covered by windows of smaller documents."""

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, told: pa.Table) -> pa.Table:
        pack = _Pack(table)
        places, hashes = pack.windows(window)
        ranks = pack.rank[places]
        order, starts, lowest = _grouped(hashes, ranks)
        repeated = found_in(hashes, _told_hashes(told))
        repeated[order] |= ranks[order] > np.repeat(lowest, np.diff(np.append(starts, len(order))))
        cover = np.zeros(len(pack.words) + 1, dtype=np.int64)
        np.add.at(cover, places[repeated], 1)
        np.add.at(cover, places[repeated] + window, -1)
        keep = np.cumsum(cover)[:-1] == 0
        kept, removed, at = [], [], 0
        for text, count in zip(pack.texts, pack.counts.tolist()):
            mask = keep[at:at + count]
            at += count
            words = text.split()
            gone = count - int(mask.sum())
            if gone:
                words = [words[i] for i in np.flatnonzero(mask).tolist()]
            kept.append(b" ".join(words))
            removed.append(gone)
        return pa.table({
            "doc_id": table["doc_id"], "n_words": pa.array(pack.counts, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Drop each word covered by a ``window``-word passage that also starts in
    a document with a smaller ``doc_id``.

    Takes ``doc_id`` and ``text``; other columns, whatever their names, play no
    part. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``
    and ``kept_text``, the kept words joined by one space. Null and empty texts
    have no words and an empty kept text. Repeats inside one document stay, as
    do those between rows of the same id; rows with a null id count as one
    document after all others. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packs, slices = size // PACK_BYTES + 1, size // SLICE_BYTES + 1
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(packs)).alias("pack"),
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    anchors = (texts.groupBy("pack").applyInArrow(_ask_blocks(window, slices), _ASKED)
               .groupBy("part").applyInArrow(_find_anchors, _TOLD))
    earlier = (texts.groupBy("pack").cogroup(anchors.groupBy("pack"))
               .applyInArrow(_ask_extensions(window, slices), _ASKED)
               .groupBy("part").applyInArrow(_find_earlier, _TOLD))
    return texts.groupBy("pack").cogroup(earlier.groupBy("pack")).applyInArrow(
        _cut_out(window), "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, and
    the digest of the kept text."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
