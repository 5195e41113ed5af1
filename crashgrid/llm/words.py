"""Words of whole Arrow string columns as 64-bit hashes, without a Python loop over rows.

A word is a maximal run of word bytes of the UTF-8 text, with A-Z lower-cased. Texts are
hashed in blocks of half a MB that end between words, so memory beyond the result stays
bounded however long one text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Word bytes when words are separated by ASCII white space only.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Word bytes when words are ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
ALPHANUMERIC[0x80:] = True

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a column of texts, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``length`` are in
    bytes of ``data``, where text ``i`` begins at ``offsets[i]``.
    """

    hash: np.ndarray
    start: np.ndarray
    length: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within one text, and each run's first word."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        whole = np.ones(n, dtype=bool)
        for back in range(1, size):
            ends = self.first[1:-1] - back
            whole[ends[(ends >= 0) & (ends < n)]] = False
        return combine(self.hash, size)[whole], np.flatnonzero(whole)

    def bytes_of(self, a: int, b: int) -> bytes:
        """Words ``a`` to ``b`` (exclusive), lower-cased and joined by single spaces."""
        return b" ".join(
            _LOWER[self.data[s : s + n]].tobytes() for s, n in zip(self.start[a:b], self.length[a:b], strict=True)
        )


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, whatever text they belong to."""
    n = len(hashes) - size + 1
    total = np.full(n, np.uint64(size), dtype=np.uint64)
    for j in range(size):
        total += hashes[j : j + n] * _STEP[j % 64] + np.uint64(j // 64)
    return mix(total)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null reads as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _blocks(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about BLOCK_BYTES that end between words."""
    a = 0
    while a < len(data):
        b = min(a + BLOCK_BYTES, len(data))
        text_end = offsets[np.searchsorted(offsets, b)]
        while b < text_end and word_bytes[data[b]]:
            gap = np.flatnonzero(~word_bytes[data[b : min(b + 4096, text_end)]])
            b = b + int(gap[0]) if len(gap) else min(b + 4096, int(text_end))
        yield a, int(b)
        a = int(b)


def hash_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Hash every word of every text of an Arrow string column."""
    data, offsets = text_bytes(texts)
    hashes, starts, lengths = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for a, b in _blocks(data, offsets, word_bytes):
        block = data[a:b]
        inside = word_bytes[block]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        cuts = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a
        opens[cuts] = inside[cuts]
        at = np.flatnonzero(inside)
        if not len(at):
            continue
        begins = np.flatnonzero(opens[at])
        size = np.diff(begins, append=len(at))
        place = np.arange(len(at)) - np.repeat(begins, size)
        powers = np.cumprod(np.full(int(size.max()), _BASE))
        hashes.append(mix(np.add.reduceat(_BYTE_VALUES[block[at]] * powers[place], begins)))
        starts.append(at[begins] + a)
        lengths.append(size)
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), start, np.concatenate(lengths), np.searchsorted(start, offsets), data, offsets)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``most_bytes`` at most, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most_bytes, side="right")) - 1)
            yield batch.slice(a, b - a)
            a = b
        pa.default_memory_pool().release_unused()
