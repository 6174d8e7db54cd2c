"""Counting word sequences in a trie of word ids with burstable containers.

The trie is shallow: hash containers hold the counts of whole subtrees, and a
container that grows too large bursts into two, each with the subtrees of some
of its words. When the trie has met as many words as it can number, all its
subtrees leave as one sorted run of sequences and counts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LENGTH = 4
"""Words of a counted sequence; shorter ones are its beginnings."""
BURST = 1 << 16
"""Entries from which a container bursts."""
_ID_BITS = 16
"""Bits of a word id: the ids of a whole sequence fit 64 bits."""
SLICE = 1 << 14
"""Bytes of text counted at a time, with half as many words at most."""
MOST_WORDS = (1 << _ID_BITS) - SLICE // 2 - LENGTH
"""Distinct words from which a trie takes no further slice."""

BREAK = b"\xff"
"""Stands between pieces of text; never a byte of UTF-8."""
_FOLD = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)


def tokens(text: bytes) -> list[bytes]:
    """Lower-case words of a text, with ``BREAK`` between its pieces."""
    return text.translate(_FOLD).replace(BREAK, b" " + BREAK + b" ").split()


_SLICE_END = re.compile(rb"[ \t\n]")


def slices(text: bytes, size: int = SLICE) -> Iterator[bytes]:
    """Pieces of a long text of about ``size`` bytes, cut between words."""
    start = 0
    while start < len(text):
        found = _SLICE_END.search(text, start + size)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


class SequenceTrie:
    """Counts of the sequence of up to four words that starts at each word.

    A sequence ends early at the end of its piece of text. ``pending`` are the
    last words of a text that goes on."""

    def __init__(self, pending: list[bytes] | None = None) -> None:
        self.pending = pending or []
        self.ids: defaultdict[bytes, int] = defaultdict(count(1).__next__)
        self.ids[BREAK] = 0
        # Each container holds the sequences from its bound up to the next.
        self.bounds, self.containers = [0], [Counter()]

    def full(self) -> bool:
        return len(self.ids) > MOST_WORDS

    def add(self, text: bytes) -> None:
        """Count the sequences of a slice of text. The last words wait for the
        next slice, which may go on with their sequences."""
        words = self.pending + tokens(text)
        self.pending = words[max(len(words) - LENGTH + 1, 0):]
        self._count(words, max(len(words) - LENGTH + 1, 0))

    def finish(self) -> None:
        """Count the sequences of the words that still wait."""
        self._count(self.pending, len(self.pending))
        self.pending = []

    def _count(self, words: list[bytes], n: int) -> None:
        """Count the sequences that start at the first ``n`` words."""
        ids = np.zeros(n + LENGTH - 1, dtype=np.uint64)
        known = list(map(self.ids.__getitem__, words))
        ids[:len(known)] = known
        inside, keys = ids[:n] > 0, ids[:n]
        starts = inside
        for i in range(1, LENGTH):
            inside = inside & (ids[i:i + n] > 0)
            keys = (keys << np.uint64(_ID_BITS)) | np.where(inside, ids[i:i + n], np.uint64(0))
        keys = keys[starts]
        owner = np.searchsorted(np.array(self.bounds[1:], dtype=np.uint64), keys, side="right")
        for i in reversed(range(len(self.containers))):
            self.containers[i].update(keys[owner == i].tolist())
            if len(self.containers[i]) >= BURST:
                self._burst(i)

    def _burst(self, i: int) -> None:
        """Split a container between two words, of the first level that has
        sequences on both sides."""
        held = self.containers[i]
        middle = int(np.partition(np.fromiter(held, np.uint64), len(held) // 2)[len(held) // 2])
        for level in reversed(range(LENGTH)):
            bound = middle >> (_ID_BITS * level) << (_ID_BITS * level)
            if bound > min(held):
                break
        self.bounds.insert(i + 1, bound)
        self.containers[i:i + 1] = [Counter({key: n for key, n in held.items() if (key >= bound) == upper})
                                    for upper in (False, True)]

    def run(self) -> tuple[list[pa.Array], np.ndarray]:
        """All sequences in order, as one column for each word (empty where a
        sequence is shorter), and their counts."""
        vocabulary = sorted(word for word in self.ids if word != BREAK)
        rank = np.zeros(len(self.ids), dtype=np.uint64)
        rank[[self.ids[word] for word in vocabulary]] = np.arange(1, len(vocabulary) + 1)
        keys = np.concatenate([np.fromiter(held, np.uint64) for held in self.containers])
        n = np.concatenate([np.fromiter(held.values(), np.int64) for held in self.containers])
        shifts = [np.uint64(_ID_BITS * level) for level in reversed(range(LENGTH))]
        mask = np.uint64((1 << _ID_BITS) - 1)
        spelled = sum((rank[(keys >> shift) & mask] << shift for shift in shifts), np.uint64(0))
        order = np.argsort(spelled)
        words = pa.array([b"", *vocabulary], pa.binary())
        return [words.take(pa.array((spelled[order] >> shift) & mask)) for shift in shifts], n[order]


def lines(columns: list[pa.Array], counts: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """A run as lines of text, and where each line starts. Words hold neither
    blanks nor line breaks."""
    ends = pc.binary_join_element_wise(pa.array(counts).cast(pa.string()).cast(pa.binary()), b"", b"\n")
    joined = pc.binary_join_element_wise(*columns, ends, b" ")
    _, offsets, text = joined.buffers()
    return memoryview(text or b""), np.frombuffer(offsets, dtype=np.int32)[:len(joined) + 1]


def pack(text: bytes) -> bytes:
    return len(text).to_bytes(8, "little") + pa.compress(text, codec="zstd", asbytes=True)


def unpack(data: bytes) -> pa.Table:
    """The columns ``w1`` to ``w4`` and ``n`` of packed lines."""
    from pyarrow import csv

    size = int.from_bytes(data[:8], "little")
    text = pa.decompress(data[8:], decompressed_size=size, codec="zstd")
    names = [f"w{i + 1}" for i in range(LENGTH)]
    return csv.read_csv(
        pa.BufferReader(text), csv.ReadOptions(column_names=[*names, "n"], block_size=size + 1, use_threads=False),
        csv.ParseOptions(delimiter=" ", quote_char=False, ignore_empty_lines=False),
        csv.ConvertOptions(column_types={**dict.fromkeys(names, pa.binary()), "n": pa.int64()},
                           strings_can_be_null=False))
