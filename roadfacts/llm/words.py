"""Split and hash the words of Arrow text columns with array operations.

Texts stay UTF-8 bytes; no Python string is made per word. Null texts count as
empty. A word is a longest run of bytes that are not separators.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes of text handled at once; temporary arrays take about thirty times as much.
SLICE_BYTES = 2 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Everything in ASCII but letters and digits separates.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:128] = True
NOT_ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
_BASE = 0x2545F4914F6CDD1D


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE, U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text (a longer text stands alone)."""
    offsets, _ = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and the bytes they point into."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


@dataclass
class Words:
    """The words of some texts: spans in ``data`` and, per text, a range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, fold: np.ndarray = LOWER, most: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``most`` bytes, after mapping bytes by ``fold``."""
        lengths = self.ends - self.starts
        if most is not None:
            lengths = np.minimum(lengths, most)
        return _hash_spans(fold[self.data], self.starts, lengths)

    def lowered(self) -> Words:
        """The same words with A-Z in lower case."""
        return Words(LOWER[self.data], self.starts, self.ends, self.bounds)

    def hashes_at(self, index: np.ndarray) -> np.ndarray:
        """Hashes of the words with these numbers, as they are written, in the shape of ``index``."""
        starts = self.starts[index].ravel()
        return _hash_spans(self.data, starts, self.ends[index].ravel() - starts).reshape(index.shape)

    def equal(self, at: np.ndarray, other: Words, other_at: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` words from each ``at`` on are, byte by byte, those from ``other_at`` on in ``other``."""
        own, their = at[:, None] + np.arange(length), other_at[:, None] + np.arange(length)
        lengths = self.ends[own] - self.starts[own]
        same = (lengths == other.ends[their] - other.starts[their]).all(axis=1)
        rows = np.flatnonzero(same)
        if len(rows):
            lengths = lengths[rows].ravel()
            place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            a = self.data[place + np.repeat(self.starts[own[rows]].ravel(), lengths)]
            b = other.data[place + np.repeat(other.starts[their[rows]].ravel(), lengths)]
            row = np.repeat(np.repeat(rows, length), lengths)
            same[row[a != b]] = False
        return same

    def shapes(self) -> np.ndarray:
        """A hash of each word's outline: runs of capitals, small letters and digits count as one mark each."""
        marks = _OUTLINE[self.data]
        keep = np.ones(len(marks), bool)
        keep[1:] = marks[1:] != marks[:-1]
        keep[self.starts] = True
        inside = np.cumsum(keep)
        return _hash_spans(marks[keep], inside[self.starts] - 1, inside[self.ends - 1] - inside[self.starts] + 1)


_OUTLINE = np.arange(256, dtype=np.uint8)
_OUTLINE[65:91], _OUTLINE[97:123], _OUTLINE[48:58], _OUTLINE[128:] = 65, 97, 48, 97


def _hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, U64)
    first = np.zeros(len(starts), np.int64)
    np.cumsum(lengths[:-1], out=first[1:])
    place = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(first, lengths)
    at = place + np.repeat(starts, lengths)
    values = _BYTE_VALUES[data[at]] * _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, first) ^ (lengths.astype(U64) * U64(0xD6E8FEB86659FD93)))


def split(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    offsets, data = text_bytes(texts)
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def ngrams(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` words in a row, never across texts, with the bounds of each text's own."""
    count = np.diff(bounds)
    sizes = np.maximum(count - n + 1, 0)
    out_bounds = np.zeros(len(bounds), np.int64)
    np.cumsum(sizes, out=out_bounds[1:])
    if len(words) < n or not out_bounds[-1]:
        return np.zeros(0, U64), np.zeros(len(bounds), np.int64)
    h = words[: len(words) - n + 1] + U64(n)
    for j in range(1, n):
        h = mix(h) + words[j : len(words) - n + 1 + j]
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], sizes)
    return mix(h[at]), out_bounds
