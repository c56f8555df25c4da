"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A chunk that starts anywhere in a text may cut a word and so begin with wrong
tokens. Neighbouring chunks therefore overlap. Both give the positions where
their tokens begin, and the counts are spliced at a position that is common to
both and stable: a blank between two letters always begins a new word of the
splitting pattern, whatever stands further left or right. If the overlap has no
such position, it is widened, and the chunk too if need be.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfacts.llm import words
from roadfacts.llm.bpe_codec import byte_symbols

#: How byte-level vocabularies of this kind split a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_BYTES = 1 << 16
OVERLAP_BYTES = 1 << 9


class TokenCounter:
    """Counts the tokens of texts under a byte-level ``.json`` tokenizer file."""

    def __init__(self, path: str, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        value = {s: b for b, s in enumerate(byte_symbols())}
        vocabulary = spec["model"]["vocab"].items()
        ranks = {bytes(map(value.__getitem__, t)): i for t, i in vocabulary if t not in special}
        self._encoding = tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in (*ranks.items(), *((t.encode(), i) for t, i in special.items())):
            self._lengths[i] = len(token)
        self._chunk, self._overlap = chunk, overlap

    def _encode(self, data: bytes) -> list[int]:
        return self._encoding.encode(data.decode("utf-8"), allowed_special="all")

    def _starts(self, data: bytes, start: int, end: int) -> np.ndarray:
        """Where each token of one chunk begins in the whole text."""
        lengths = self._lengths[self._encode(data[start:end])]
        return start + np.cumsum(lengths) - lengths

    def count(self, data: bytes) -> int:
        """The number of tokens of a text, given in UTF-8."""
        if len(data) <= self._chunk:
            return len(self._encode(data))
        total, start, size = 0, 0, self._chunk
        end = _character(data, size)
        tokens = self._starts(data, start, end)
        while end < len(data):
            overlap = self._overlap
            while True:
                again = _character(data, end - overlap)
                if again <= start:  # no stable position in this chunk: take a longer one
                    size *= 2
                    end = _character(data, start + size)
                    tokens = self._starts(data, start, end)
                    break
                next_end = _character(data, again + max(self._chunk, 2 * overlap))
                following = self._starts(data, again, next_end)
                common = np.intersect1d(tokens[tokens > again], following, assume_unique=True)
                stable = [p for p in common.tolist() if _between_letters(data, p)]
                if stable:
                    total += int(np.searchsorted(tokens, stable[0]))
                    start, end, size = stable[0], next_end, self._chunk
                    tokens = following[np.searchsorted(following, start) :]
                    break
                overlap *= 2
        return total + len(tokens)


def _character(data: bytes, at: int) -> int:
    """The first position from ``at`` on where a character begins."""
    at = max(at, 0)
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return min(at, len(data))


def _between_letters(data: bytes, at: int) -> bool:
    """Whether an ASCII letter, a blank and an ASCII letter stand around ``at``."""
    return data[at : at + 1] == b" " and data[at - 1 : at].isalpha() and data[at + 1 : at + 2].isalpha()


def token_counts(
    documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Count the tokens of whole texts: one row ``(id, n_bytes, n_tokens)`` per row.

    ``vocabulary`` is the path of a byte-level tokenizer file, readable on every
    executor. Special tokens count as one inside texts and none are added. Null
    and empty texts have no tokens. Repeated rows stay repeated; other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            for part in words.slices(batch, "text"):
                offsets, data = words.text_bytes(part.column("text"))
                counts = [
                    counter.count(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)
                ]
                columns = [part.column("id"), pa.array(np.diff(offsets), pa.int64()), pa.array(counts, pa.int64())]
                yield pa.record_batch(columns, names=["id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
