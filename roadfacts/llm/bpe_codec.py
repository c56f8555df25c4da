"""Byte-pair encoding and decoding of text columns with a tokenizer's vocabulary file.

Ids are those of the ``tokenizers`` library for files whose normaliser is NFC,
white space to blanks and lower case, whose pre-tokenizer splits by one pattern,
and whose merges mark the end of a word. Packed ids are little-endian unsigned
32-bit integers in one binary value.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, normalizers, pre_tokenizers

from roadfacts.llm import words

#: Encodings are kept for reuse within a task until they take about so many bytes.
REMEMBERED_BYTES = 120 << 20
#: What an encoding takes besides its text and ids.
ENTRY_BYTES = 300


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


_NONE = 1 << 40
_EDGE, _GONE = -1, -2


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One integer for two symbols; edges and merged places never equal a real pair."""
    return np.where((left < 0) | (right < 0), -1, (left << 32) | right)


class BpeCodec:
    """A vocabulary with its merges, read from a ``.json`` tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocabulary: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        self.tokens = {i: t for t, i in vocabulary.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        pattern = Regex(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self._split = pre_tokenizers.Split(pattern, "removed", invert=True)
        symbols = byte_symbols()
        self._inner = np.array([vocabulary[s] for s in symbols])
        self._last = np.array([vocabulary[s + end] for s in symbols])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, self._made = (
            np.array([vocabulary[m] for m in column], np.int64)
            for column in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs])
        )
        order = np.argsort(_pair(left, right))
        self._pairs, self._ranks = _pair(left, right)[order], order
        # Merges whose product takes part in a merge of lower rank go one place at a time.
        first_use = np.full(max(self.tokens) + 1, len(pairs))
        np.minimum.at(first_use, np.concatenate([left, right]), np.tile(np.arange(len(pairs)), 2))
        self._single = first_use[self._made] < np.arange(len(pairs))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or ``_NONE``."""
        wanted = _pair(left, right)
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where(self._pairs[at] == wanted, self._ranks[at], _NONE)

    def merged(self, pieces: list[str]) -> list[bytes]:
        """Encode distinct pieces together through an index of pair occurrences; returns packed ids.

        All pieces lie in one row of symbols, with an edge between two. The
        index holds every position where a pair with a rank stands. Pieces do
        not share pairs, so each round applies the lowest active rank of every
        piece at all its positions at once; ranks go up within each piece.
        Only the entries beside a merge are looked up again.
        """
        raw = [p.encode("utf-8") for p in pieces]
        sizes = np.array([len(r) for r in raw], np.int64)
        starts = np.cumsum(sizes + 1) - sizes
        data = np.frombuffer(b"\0" + b"\0".join(raw) + b"\0", np.uint8)
        symbols = self._inner[data]
        symbols[starts + sizes - 1] = self._last[data[starts + sizes - 1]]
        symbols[0] = symbols[starts + sizes] = _EDGE
        piece = np.repeat(np.arange(len(raw)), sizes + 1)
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        rank = np.full(len(data), _NONE)
        rank[:-1] = self._rank(symbols[:-1], symbols[1:])
        index = np.flatnonzero(rank < _NONE)
        while len(index):
            active = rank[index]
            first = np.flatnonzero(np.diff(piece[index - 1], prepend=-1))
            lowest = np.minimum.reduceat(active, first)
            use = active == np.repeat(lowest, np.diff(first, append=len(index)))
            i = index[use]
            # Of pairs that overlap, as in "aaa", every second one merges, from the left.
            follows = np.concatenate([[False], after[i[:-1]] == i[1:]])
            run = np.maximum.accumulate(np.where(follows, 0, np.arange(len(i))))
            again = np.diff(piece[i - 1], prepend=-1) == 0
            i = i[((np.arange(len(i)) - run) % 2 == 0) & ~(again & self._single[rank[i]])]
            j = after[i]
            k = after[j]
            symbols[i], symbols[j] = self._made[rank[i]], _GONE
            after[i], before[k], rank[j] = k, i, _NONE
            beside = np.concatenate([i, before[i]])
            rank[beside] = self._rank(symbols[beside], symbols[after[beside]])
            if len(index) * 16 > len(data):
                index = np.flatnonzero(rank < _NONE)
            else:
                index = np.union1d(index, beside)
                index = index[rank[index] < _NONE]
        kept = symbols >= 0
        counts = np.add.reduceat(kept[1:], starts - 1, dtype=np.int64) if len(raw) else []
        ids, ends = symbols[kept].astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)] if len(raw) else []

    def pieces(self, text: str) -> list[str | int]:
        """The pieces that are encoded on their own; special tokens appear as their ids."""
        if text.isascii() and text.isalpha():
            return [text.lower()]
        out: list[str | int] = []
        for part in self._special_pattern.split(text) if self._special else [text]:
            if part in self._special:
                out.append(self._special[part])
            elif part:
                lower = part.lower() if part.isascii() else self._normal.normalize_str(part)
                out += [piece for piece, _ in self._split.pre_tokenize_str(lower)]
        return out


class TextEncoder:
    """Encodes texts one after another and remembers what it has encoded."""

    def __init__(self, codec: BpeCodec):
        self._codec = codec
        self._forget()

    def _forget(self) -> None:
        self._runs: dict[str, bytes] = {"": b""}
        self._pieces: dict[str | int, bytes] = {}
        self._held = 0

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Packed ids of each text. No piece spans blanks, tabs or line breaks, so each run between them is encoded once."""
        split = [(t or "").replace("\n", " ").replace("\t", " ").split(" ") for t in texts]
        if self._held > REMEMBERED_BYTES:
            self._forget()
        new = {run: self._codec.pieces(run) for run in {r for runs in split for r in runs} - self._runs.keys()}
        unknown = list({p for pieces in new.values() for p in pieces if p not in self._pieces})
        self._pieces |= {p: p.to_bytes(4, "little") for p in unknown if isinstance(p, int)}
        unknown = [p for p in unknown if isinstance(p, str)]
        self._pieces.update(zip(unknown, self._codec.merged(unknown), strict=True))
        for run, pieces in new.items():
            self._runs[run] = b"".join(map(self._pieces.__getitem__, pieces))
            self._held += ENTRY_BYTES + 2 * (len(run) + len(self._runs[run]))
        return [b"".join(map(self._runs.__getitem__, runs)) for runs in split]


def encode(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts: one row ``(id, n_tokens, ids)`` per row, ``ids`` packed.

    ``vocabulary`` is the path of the tokenizer file, readable on every
    executor. Special tokens are recognised inside texts and none are added.
    Null and empty texts have no tokens. Repeated rows stay repeated; other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(BpeCodec(vocabulary))
        for batch in batches:
            for part in words.slices(batch, "text"):
                ids = pa.array(encoder.encode(part.column("text").to_pylist()), pa.binary())
                yield pa.record_batch([part.column("id"), ids], names=["id", "ids"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids binary").select(
        F.col("id").alias(id_column), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"
    )


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``: the tokens of the packed ``ids`` joined by blanks, as files without a decoder define it.

    Ids that the vocabulary lacks are passed over; null ids give an empty text.
    All other columns are kept.
    """
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = BpeCodec(vocabulary).tokens
        known = np.array([i in tokens for i in range(max(tokens) + 1)])
        for batch in batches:
            texts = []
            for packed in batch.column("ids"):
                ids = np.frombuffer(packed.as_py() or b"", "<u4")
                ids = ids[ids < len(known)]
                texts.append(" ".join(map(tokens.__getitem__, ids[known[ids]].tolist())))
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(run, schema)
