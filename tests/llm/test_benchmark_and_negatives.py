"""Benchmark passages, hard negatives and target sampling against plain Python. All rows are made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadfacts.llm import decontamination, hard_negatives, target_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").encode().lower().decode())


def made_up_texts(n, vocabulary, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(vocabulary, k=rng.choice([0, 3, 30, 90]))) for _ in range(n)]


# Few words, so that windows recur and many positions allow no shift.
VOCABULARY = ["Road", "rain", "ñandú", "x", "7", "of-the", "dark,", "straße", "night"]
ITEMS = [
    ("i1", "one two three four five six seven eight nine ten eleven twelve"),
    ("i2", "Two; three four five six seven eight nine ten ELEVEN!"),
    ("i10", "short item"),
    ("i3", "x"),
    (None, "a passage without an id that still counts as part of the benchmark"),
    ("i4", None),
    ("i5", " ... "),
    ("i1", "a second text of the same item, told apart by nothing but its words"),
    ("i1", "one two three four five six seven eight nine ten eleven twelve"),
]
DOCUMENTS = [
    "zero ONE two three four five six, seven eight nine ten eleven thirteen",
    "a SHORT... item of note",
    None,
    "",
    "two three four five six seven eight nine ten",
    "this passage without an id that still counts as part of the world",
    "of the same item, told apart by nothing but its words " * 3,
]


def expected_passages(documents, items):
    windows = {}
    for item, text in items:
        found = words_of(text)
        n = min(len(found), 10)
        for i in range(len(found) - n + 1 if n else 0):
            windows.setdefault(tuple(found[i : i + n]), set()).update([item] if item else [])
    out = []
    for text in documents:
        found = words_of(text)
        hit, names = [False] * len(found), set()
        for n in {len(w) for w in windows}:
            for i in range(len(found) - n + 1):
                if tuple(found[i : i + n]) in windows:
                    names |= windows[tuple(found[i : i + n])]
                    hit[i : i + n] = [True] * n
        out.append((len(found), hit, sorted(names)))
    return out


@pytest.mark.parametrize("small_parts", [False, True])
def test_passages_equal_a_plain_search(spark, monkeypatch, small_parts):
    if small_parts:  # several passes over the documents, with items cut into pieces
        monkeypatch.setattr(decontamination, "PASS_WORDS", 400)
        monkeypatch.setattr(decontamination, "PIECE_WINDOWS", 7)
    items = ITEMS + [(f"r{i}", t) for i, t in enumerate(made_up_texts(12, VOCABULARY, 1))]
    texts = DOCUMENTS + made_up_texts(40, VOCABULARY, 2) + [" ".join(made_up_texts(40, VOCABULARY, 3)), items[9][1]]
    documents = spark.createDataFrame(
        [(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, item string, hits int"
    )
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r["doc_id"]: r for r in decontamination.find_passages(documents, benchmark).collect()}
    assert len(got) == len(texts)
    for i, (n_words, hit, names) in enumerate(expected_passages(texts, items)):
        marked = [False] * n_words
        for start, end in got[i]["hits"]:
            marked[start:end] = [True] * (end - start)
        assert (got[i]["n_words"], marked, got[i]["items"]) == (n_words, hit, names)


def test_passages_of_empty_tables_and_repeated_rows(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    documents = spark.createDataFrame([(1, "short item"), (1, "short item"), (None, "x")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["items"]) for r in decontamination.find_passages(documents, benchmark).collect())
    assert got == [(0, ["i3"]), (1, ["i10"]), (1, ["i10"])]
    assert decontamination.find_passages(documents.limit(0), benchmark).count() == 0
    clean = decontamination.find_passages(documents, benchmark.limit(0)).collect()
    assert len(clean) == 3 and not any(r["hits"] or r["items"] for r in clean)


def expected_negatives(rows, is_anchor):
    """``rows``: id, integer vector, label."""
    out = []
    for anchor, vector, label in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for s, positive, _ in [x for x in scored if x[2] == label][:5]:
            fitting = [(i, -t) for t, i, other in scored if other != label and -30 * s <= -100 * t <= -90 * s]
            out += [(anchor, positive, rank, i, -s, t) for rank, (i, t) in enumerate(fitting[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [4096, 50])
def test_negatives_equal_all_scores_sorted(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    # Few distinct components make many ties; a third of the rows is one vector.
    vectors = rng.integers(-3, 6, (300, 4))
    vectors[::3] = [3, 1, 0, 2]
    vectors[7] = 0
    rows = [(i, v.tolist(), int(rng.integers(0, 3)) if i > 2 else 9) for i, v in enumerate(vectors)]
    given = [(i, [x / 256 for x in v], label, "clash") for i, v, label in rows]
    odd = [  # none of these takes part
        (1000, None, 1, "a"),
        (1010, [1.0, None, 1.0, 1.0], 1, "a"),
        (1020, [1.0, math.nan, 1.0, 1.0], 1, "a"),
        (1030, [1.0, math.inf, 1.0, 1.0], 1, "a"),
        (1040, [1.0, 1.0, 1.0, 1.0], None, "a"),
        (1050, [], 1, "a"),
        (1060, [1.0], 1, "a"),
        (None, [1.0, 1.0, 1.0, 1.0], 1, "a"),
    ]
    frame = spark.createDataFrame(given + odd + given[:40], "vec_id long, embedding array<double>, label int, block string")
    found = hard_negatives.mine(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in found) == expected_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine(frame.limit(0), F.lit(True)).count() == 0


def test_threshold_leaves_rows_unread():
    """Where one component decides, the search ends long before all rows are scored."""
    vectors = np.stack([np.arange(5000), np.zeros(5000, int)], axis=1)
    lists = hard_negatives.SortedLists(vectors, np.arange(5000))
    reads = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            reads.append(np.size(key))
            return np.asarray(self)[key]

    lists.vectors = vectors.view(Counted)
    (rows, scores), = lists.best(np.array([2, 0]), np.array([[0, 10**9]]), 3, np.zeros(5000, bool))
    assert rows.tolist() == [4999, 4998, 4997] and scores.tolist() == [9998, 9996, 9994]
    assert sum(reads) < 200


def expected_draw(documents, target, percent):
    def features(text):
        found = words_of(text)
        grams = [" ".join(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
        return len(found), [crc32(g.encode()) % 10_000 for g in grams]

    own = {i: features(t) for i, t in documents}
    s, t = Counter(b for _, f in own.values() for b in f), Counter(b for text in target for b in features(text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    out = {}
    for i, (n, found) in own.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    fit = sorted((i for i in out if out[i][0] >= 20), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(fit[: percent * len(fit) // 100], 1):
        out[i][4] = rank
    return out


def test_drawn_documents_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(target_sampling, "PIECE_BYTES", 64)  # most texts span several pieces
    texts = [None, "", " .,", "one", "one TWO", "A" * 300 + " b"] + made_up_texts(120, VOCABULARY, 8)
    target = made_up_texts(5, VOCABULARY[:4], 9) + [None]
    documents = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    found = target_sampling.draw(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    got = {r["doc_id"]: list(r)[1:] for r in found.collect()}
    assert got == expected_draw(list(enumerate(texts)), target, 30)


def test_draw_with_repeated_and_missing_ids_and_empty_tables(spark):
    long_text = " ".join(map(str, range(25)))
    documents = spark.createDataFrame([(1, long_text), (1, long_text), (None, long_text), (2, "few")], "doc_id long, text string")
    target = spark.createDataFrame([(long_text,)], "text string")
    rows = target_sampling.draw(documents, target, percent=100).collect()
    assert sorted((r["doc_id"] or 0, r["rank"] or 0) for r in rows) == [(0, 0), (1, 1), (1, 2), (2, 0)]
    assert target_sampling.draw(documents.limit(0), target).count() == 0
    assert target_sampling.draw(documents, target.limit(0), percent=100).where("rank > 0").count() == 2
