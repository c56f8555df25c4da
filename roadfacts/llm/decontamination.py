"""Benchmark passages in documents, by Wu-Manber search for many strings at once.

The strings are windows of consecutive benchmark words; an item shorter than a
window is one string. Search runs over words instead of characters:

* a shift table tells, for each block of two words, how far every window that
  could still match lies ahead, so most positions are never looked at;
* where no shift is possible, the block is the suffix of some window; the bucket
  of the suffix's hash has the strings that may stand there, in the order of the
  hashes of their other words too;
* comparing the words byte by byte confirms an occurrence.

Many positions of a batch of texts advance side by side as array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfacts.llm import words
from roadfacts.llm.storage import stored

WINDOW_WORDS = 10
BLOCK_WORDS = 2
#: One pass over the documents looks for the windows of about so many benchmark words.
PASS_WORDS = 1 << 20
#: Longer items are cut into pieces that hold so many windows each.
PIECE_WINDOWS = 4096
#: So many words of a text are searched by one position that moves on.
STRETCH_WORDS = 256

_WITHIN_BUCKET = words.U64((1 << 48) - 1)
_SPANS = "array<struct<start: int, end: int>>"


class WindowSearch:
    """The tables for all windows of one length within ``texts``; ``owners`` has an item number for each text."""

    def __init__(self, texts: words.Words, owners: np.ndarray, length: int):
        self.length, self.texts = length, texts
        self.block = min(BLOCK_WORDS, length)
        counts = np.diff(texts.bounds) - length + 1
        first = np.repeat(texts.bounds[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        hashes = texts.hashes()
        keys = self._keys(hashes[first[:, None] + np.arange(length)])
        self.keys, at, window = np.unique(keys, return_index=True, return_inverse=True)
        self.first = first[at]

        size = 1 << max(16, int(len(hashes) * 8).bit_length())
        self.shifts = np.full(size, length - self.block + 1, np.uint8)
        for end in range(self.block, length + 1):
            block = hashes[(self.first + end - self.block)[:, None] + np.arange(self.block)]
            np.minimum.at(self.shifts, self._slots(block), length - end)

        # Windows of one passage mostly belong to the same items; each such set is kept once.
        window, owner = np.divmod(np.unique(window * (owners.max() + 1) + np.repeat(owners, counts)), owners.max() + 1)
        starts = np.searchsorted(window, np.arange(len(self.keys)))
        marks = np.add.reduceat(words.mix(owner.astype(words.U64) + words.U64(1)), starts)
        _, chosen, self.owner_set = np.unique(marks, return_index=True, return_inverse=True)
        ends = np.append(starts[1:], len(owner))
        self.owner_sets = [owner[starts[i] : ends[i]] for i in chosen]

    def _slots(self, block: np.ndarray) -> np.ndarray:
        return (_combined(block) & words.U64(len(self.shifts) - 1)).astype(np.int64)

    def _keys(self, window: np.ndarray) -> np.ndarray:
        """Strings by bucket: the suffix's hash is in the upper 16 bits, that of the whole string in the others."""
        suffix, whole = _combined(window[:, -self.block :]), _combined(window)
        return (suffix & ~_WITHIN_BUCKET) | (whole & _WITHIN_BUCKET)

    def find(self, texts: words.Words) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence in ``texts``: the number of its first word, and the window's number."""
        at, stop = _stretches(texts.bounds, self.length)
        found, windows = [], []
        while len(at):
            shift = self.shifts[self._slots(texts.hashes_at(at[:, None] + np.arange(1 - self.block, 1)))]
            begin = at[shift == 0] - self.length + 1
            if len(begin):
                key = self._keys(texts.hashes_at(begin[:, None] + np.arange(self.length)))
                window = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                begin, window = begin[self.keys[window] == key], window[self.keys[window] == key]
                same = texts.equal(begin, self.texts, self.first[window], self.length)
                found.append(begin[same])
                windows.append(window[same])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *found]), np.concatenate([none, *windows])


def _combined(hashes: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    out = np.zeros(len(hashes), words.U64)
    for column in hashes.T:
        out = words.mix(out + column)
    return out


def _stretches(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows may end, cut into stretches of bounded length: the first such word and the one after the last."""
    first, last = bounds[:-1] + length - 1, bounds[1:]
    counts = np.maximum(-(-(last - first) // STRETCH_WORDS), 0)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(first, counts) + within * STRETCH_WORDS
    return start, np.minimum(start + STRETCH_WORDS, np.repeat(last, counts))


class PassageSearch:
    """All windows of some benchmark texts. ``names`` has the id of each; null ones are found but not named."""

    def __init__(self, texts: pa.Array, names: pa.Array):
        self.names = sorted({n for n in names.to_pylist() if n is not None})
        number = {n: i for i, n in enumerate(self.names, 1)}
        owners = np.array([number.get(n, 0) for n in names.to_pylist()], np.int64)
        lengths = np.diff(words.split(texts, words.NOT_ALPHANUMERIC).bounds).clip(max=WINDOW_WORDS)
        self.searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            use = np.flatnonzero(lengths == length)
            part = words.split(texts.take(pa.array(use)), words.NOT_ALPHANUMERIC).lowered()
            self.searches.append(WindowSearch(part, owners[use], length))

    def search(self, texts: words.Words, known: list) -> tuple[list[list], list[list]]:
        """Per text, the spans of words in ``known`` or in any occurrence, and the names of the items that occur."""
        change, items = np.zeros(len(texts.starts) + 1, np.int64), {}
        for text, spans in enumerate(known):
            for span in spans:
                change[texts.bounds[text] + span["start"]] += 1
                change[texts.bounds[text] + span["end"]] -= 1
        for search in self.searches:
            begin, window = search.find(texts)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + search.length, -1)
            text = np.searchsorted(texts.bounds, begin, "right") - 1
            sets = len(search.owner_sets)
            for pair in np.unique(text * sets + search.owner_set[window]).tolist():
                items.setdefault(pair // sets, []).append(search.owner_sets[pair % sets])
        hit = np.cumsum(change[:-1]) > 0
        edge = np.zeros(len(change), bool)
        edge[texts.bounds] = True
        starts = np.flatnonzero(hit & (edge[:-1] | ~np.append(False, hit[:-1])))
        ends = np.flatnonzero(hit & (edge[1:] | ~np.append(hit[1:], False))) + 1
        spans = [[] for _ in known]
        for text, start, end in zip((np.searchsorted(texts.bounds, starts, "right") - 1).tolist(), starts, ends, strict=True):
            spans[text].append({"start": start - texts.bounds[text], "end": end - texts.bounds[text]})
        names = [
            [self.names[i - 1] for i in np.unique(np.concatenate(items[text])).tolist() if i] if text in items else []
            for text in range(len(known))
        ]
        return spans, names


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Benchmark texts in pieces of at most ``PIECE_WINDOWS`` windows, with the number of words of each."""
    for batch in batches:
        for part in words.slices(batch, "text"):
            split = words.split(part.column("text"), words.NOT_ALPHANUMERIC)
            rows = []
            for item, a, b in zip(part.column("item"), split.bounds[:-1].tolist(), split.bounds[1:].tolist(), strict=True):
                for start in range(a, max(b - WINDOW_WORDS + 1, min(a + 1, b)), PIECE_WINDOWS):
                    end = min(start + PIECE_WINDOWS + WINDOW_WORDS - 1, b)
                    text = split.data[split.starts[start] : split.ends[end - 1]].tobytes().decode()
                    rows.append({"item": item.as_py(), "text": text, "n_words": end - start})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("item", pa.string()), ("text", pa.string()), ("n_words", pa.int64())]))


def find_passages(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """Find the benchmark passages in every document: ``(id, n_words, hits, items)``, one row per document.

    Words are runs of letters, digits and non-ASCII characters, without the case
    of A-Z. ``hits`` has the spans of words, counted from 0, that lie in any
    occurrence of a window; ``items`` has the ids of the items whose windows
    occur, sorted as text. Null and empty texts have no words, and an empty
    benchmark hits nothing. Items that share an id count as one; windows of an
    item without an id hit, but name no item. Repeated documents are searched
    one by one. Other columns are ignored.

    A benchmark of more than ``PASS_WORDS`` words is searched for part by part,
    so that what a task holds of it stays bounded.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    pieces = stored(items.distinct().mapInArrow(_cut, "item string, text string, n_words long"), "passages")
    passes = max(1, -(-(pieces.agg(F.sum("n_words")).first()[0] or 0) // PASS_WORDS))
    found = documents.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.array().cast(_SPANS).alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    for i in range(passes):
        part = pieces.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).select("text", "item").toArrow()
        wanted = PassageSearch(*(part.column(c).combine_chunks() for c in ("text", "item")))
        found = _searched(found, documents.sparkSession.sparkContext.broadcast(wanted), last=i == passes - 1)
        if i < passes - 1:
            found = stored(found, "searched")
    return found.withColumnRenamed("id", id_column)


def _searched(documents: DataFrame, wanted: Broadcast, last: bool) -> DataFrame:
    """Add what one part of the benchmark hits; the texts are kept only for a further part."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                split = words.split(part.column("text"), words.NOT_ALPHANUMERIC).lowered()
                spans, names = wanted.value.search(split, part.column("hits").to_pylist())
                before = part.column("items").to_pylist()
                names = [sorted({*old, *new}) for old, new in zip(before, names, strict=True)]
                spans = pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
                added = [pa.array(np.diff(split.bounds), pa.int64()), spans, pa.array(names, pa.list_(pa.string()))]
                columns = dict(zip(["id", "n_words", "hits", "items"], [part.column("id"), *added], strict=True))
                if not last:
                    columns["text"] = part.column("text")
                yield pa.RecordBatch.from_pydict(columns)

    id_type = documents.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, n_words long, hits {_SPANS}, items array<string>" + ("" if last else ", text string")
    return documents.select("id", "text", "hits", "items").mapInArrow(search, columns)
