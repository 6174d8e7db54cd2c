"""Vectorised hashes of words and word sequences, used inside tasks.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D), as
in the pattern ``[^\\x20\\x09-\\x0D]+``. All functions work on whole batches
of texts with numpy and hold memory in proportion to one slice of text plus
eight bytes per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_SLICE = 1 << 20

_GAP = np.zeros(256, dtype=bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Finish a 64-bit hash: every input bit changes about half the output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def stream(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers of a seed."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64((seed * 0xD1342543DE82EF95) % (1 << 64)))


_BYTE = stream(1, 256)
_SEQUENCE = stream(2, 64) | np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)


def _position_factors(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        base = np.full(max(n, 1024), 0x5851F42D4C957F2D, dtype=np.uint64)
        base[0] = 1
        _powers = np.cumprod(base)
    return _powers


def _slices(data: bytes) -> Iterator[bytes]:
    """Pieces of about a megabyte, cut only at white space."""
    start = 0
    while start < len(data):
        found = _SPACE.search(data, start + _SLICE) if start + _SLICE < len(data) else None
        end = found.start() if found else len(data)
        yield data[start:end]
        start = end


def _hash_slice(data: bytes, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a slice, or of their first ``prefix`` bytes, and
    the byte at which each word starts."""
    raw = np.frombuffer(data, dtype=np.uint8)
    solid = ~_GAP[raw]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], solid, [False])).view(np.int8)))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, dtype=np.uint64), starts
    offsets = np.cumsum(lengths) - lengths
    chars = _BYTE[raw[solid]]
    place = np.arange(len(chars)) - np.repeat(offsets, lengths)
    chars *= _position_factors(int(lengths.max()))[place]
    if prefix:
        chars[place >= prefix] = 0
        lengths = np.minimum(lengths, prefix)
    return mix(np.add.reduceat(chars, offsets) + lengths.astype(np.uint64)), starts


def word_hashes(texts: Iterable[bytes], prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and each text's word count.

    With ``prefix``, words that share their first ``prefix`` bytes hash alike."""
    parts, counts, short = [], [], []

    def flush() -> None:
        if short:
            hashes, starts = _hash_slice(b"\n".join(short), prefix)
            ends = np.cumsum([len(text) + 1 for text in short])
            upto = np.searchsorted(starts, ends)
            parts.append(hashes)
            counts.extend(np.diff(upto, prepend=0).tolist())
            short.clear()

    size = 0
    for text in texts:
        if len(text) > _SLICE:
            flush()
            size = 0
            long = [_hash_slice(piece, prefix)[0] for piece in _slices(text)]
            parts.extend(long)
            counts.append(sum(map(len, long)))
            continue
        short.append(text)
        size += len(text)
        if size >= _SLICE:
            flush()
            size = 0
    flush()
    hashes = np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)
    return hashes, np.array(counts, dtype=np.int64)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words, by its start."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total += words[i:i + n] * _SEQUENCE[i]
    return mix(total + np.uint64(length))


def starts_inside(counts: np.ndarray, length: int) -> np.ndarray:
    """For runs over the joined words of many texts: which starts keep the
    whole run inside one text (aligned with ``sequence_hashes``)."""
    total = int(counts.sum())
    if total < length:
        return np.empty(0, dtype=bool)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(total)
    return left[:total - length + 1] >= length
