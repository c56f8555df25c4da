"""Near-duplicates, encodings, classifiers, packing and fingerprints against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadfacts.llm import (
    bpe_codec,
    fingerprints,
    labelling,
    near_duplicates,
    packing,
    text_quality,
    token_counts,
    toxicity,
)

ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "Σας Éa don't ''s  x", "a<|endoftext|>b", "word " * 3000, "x" * 5000]


def invented(seed: int, words: int) -> list[str]:
    """Made-up words; they mean nothing."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)]


def documents(spark, texts, extra=True):
    """Documents with clashing extra columns, as a caller might have them."""
    rows = [(i, t, i * 2, "x", True) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, id long, digest string, kept boolean")
    return frame if extra else frame.select("doc_id", "text")


def shingles(text: str | None) -> frozenset:
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", low) if w]
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4)))


def expected_groups(texts: list[str | None], percent: int = 85) -> list[int]:
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, j in itertools.combinations(range(len(texts)), 2):
            a, b = sets[i], sets[j]
            if group[i] != group[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    return group


def test_near_duplicates_equal_brute_force(spark):
    texts: list[str | None] = [*ODD_TEXTS, "one", "ONE", None]
    for seed in range(6):
        base = invented(seed, 90)
        for edits in range(8):
            rng = random.Random(seed * 100 + edits)
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
            texts.append(" ".join(copy))
        texts.append(" ".join(base[: 90 - 3 * seed]))
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts)
    assert [got[i]["component_id"] for i in range(len(texts))] == expected_groups(texts)
    assert all(got[i]["n_shingles"] == len(shingles(t)) for i, t in enumerate(texts))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_near_copies_of_one_text_need_no_merging(spark, monkeypatch):
    """3,000 copies that each differ in one word, and a text that a third of all rows repeats."""
    base, merged = invented(4, 150), []
    whole = near_duplicates._unmerged

    def counted(listed, stars):
        merged.append(whole(listed, stars))
        return merged[0]

    monkeypatch.setattr(near_duplicates, "_unmerged", counted)
    texts = [" ".join([*base[: i % 150], f"new{i}", *base[i % 150 + 1 :]]) for i in range(3000)] + ["the same again"] * 1500
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert merged[0].count() == 0
    assert {r["component_id"] for r in rows if r["doc_id"] < 3000} == {0}
    assert {r["component_id"] for r in rows if r["doc_id"] >= 3000} == {3000}


def test_near_duplicates_cut_long_posting_lists(spark, monkeypatch):
    """With lists cut to parts of two rows, the same groups come out."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 2)
    base = invented(1, 60)
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(0, 60, 4)]
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert [r["component_id"] for r in sorted(rows)] == expected_groups(texts)


@pytest.mark.parametrize("percent", [60, 80, 95])
def test_near_duplicates_from_another_similarity_on(spark, percent):
    """Each text gets more of its end replaced by made-up words, so that the similarities lie between 0.5 and 1."""
    texts = []
    for seed in range(4):
        base = invented(seed, 104)
        texts += [" ".join([*base[: 104 - n], *invented(1000 * seed + n, n)]) for n in range(0, 34, 3 + seed)]
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts), similar_percent=percent).collect()
    assert [r["component_id"] for r in sorted(rows)] == expected_groups(texts, percent) != expected_groups(texts)


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json")]


def test_codec_equals_the_tokenizers_library(spark, vocabularies):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *("".join(rng.choices("aab'es \né1<|>", k=40)) for _ in range(300)), " ".join(invented(2, 400))]
    library = Tokenizer.from_file(vocabularies[0])
    rows = bpe_codec.decode(bpe_codec.encode(documents(spark, texts), vocabularies[0]), vocabularies[0]).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_token_counts_equal_the_tokenizers_library(spark, vocabularies):
    library = Tokenizer.from_file(vocabularies[1])
    texts = [*ODD_TEXTS, " ".join(invented(4, 3000))]
    rows = token_counts.token_counts(documents(spark, texts), vocabularies[1]).collect()
    spliced = token_counts.TokenCounter(vocabularies[1], chunk=150, overlap=8)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        wanted = len(library.encode(text, add_special_tokens=False).ids)
        assert row["n_tokens"] == wanted == spliced.count(text.encode())
        assert row["n_bytes"] == len(text.encode())


@pytest.mark.parametrize("operator", [toxicity, text_quality])
def test_classifiers_tell_held_out_documents_apart(spark, operator):
    """One class holds made-up marker words, shouted so that both classifiers can see them."""
    texts, labels = [], []
    for i in range(240):
        words, marked = invented(i, 60), i % 4 == 0
        if marked:
            words[5::6] = ["ZORBLAX!!"] * len(words[5::6])
        texts.append(" ".join(words))
        labels.append(int(marked))
    docs = documents(spark, [*texts, None, ""])
    known = spark.createDataFrame([(i, label) for i, label in enumerate(labels) if i % 3], "doc_id long, label int")
    model = operator.fit(docs, known.union(spark.createDataFrame([(0, None), (9999, 1)], known.schema)))
    rows = {r["doc_id"]: r for r in operator.score(docs, model).collect()}
    held_out = [i for i in range(240) if i % 3 == 0]
    assert len(rows) == 242 and all(0 <= r["score"] <= 1 for r in rows.values())
    assert np.mean([rows[i]["predicted"] == labels[i] for i in held_out]) > 0.95
    assert set(docs.columns) < set(rows[0].asDict())


@pytest.mark.parametrize("operator", [toxicity, text_quality])
def test_classifiers_without_labels_or_documents(spark, operator):
    docs = documents(spark, ["a b c", None])
    none = spark.createDataFrame([], "doc_id long, label int")
    assert operator.score(docs, operator.fit(docs, none)).count() == 2
    assert operator.score(docs.limit(0), operator.fit(docs.limit(0), none)).count() == 0


def test_bucket_bounds_have_the_least_padding():
    rng = np.random.default_rng(1)
    for _ in range(30):
        counts = np.zeros(12)
        lengths = np.sort(rng.choice(12, 6, replace=False))
        counts[lengths] = rng.integers(1, 9, 6)

        def padding(bounds, counts=counts, lengths=lengths):
            return sum(counts[n] * (min(b for b in bounds if b >= n) - n) for n in lengths)

        for k in (1, 2, 3, 9):
            every = [(*c, lengths[-1]) for r in range(min(k, 6)) for c in itertools.combinations(lengths[:-1], r)]
            assert padding(packing.bucket_bounds(counts, k)) == min(map(padding, every))


def test_packing_keeps_every_token_and_the_budget(spark):
    lengths = [None, 0, 1, 5, 5, 5, 9, 10, 11, 25, 100]
    docs = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n_tokens long")
    rows = packing.pack(docs, sequence_tokens=10, batch_tokens=20, buckets=3).collect()
    for i, n in enumerate(lengths):
        own = sorted((r["first_token"], r["n_tokens"]) for r in rows if r["doc_id"] == i)
        assert sum(n for _, n in own) == (n or 0) and [a for a, _ in own] == [10 * k for k in range(len(own))]
    batches: dict = {}
    for r in rows:
        assert r["n_tokens"] <= r["padded_tokens"]
        batches.setdefault((r["padded_tokens"], r["batch"]), []).append(r)
    for (padded, _), held in batches.items():
        assert len(held) <= max(1, 20 // max(padded, 1))
    for padded in {p for p, _ in batches}:
        numbers = sorted(b for p, b in batches if p == padded)
        assert numbers == list(range(len(numbers)))
    assert packing.pack(docs.limit(0)).count() == 0


def test_fingerprints_tell_how_many_paragraphs_differ(spark):
    lines = invented(5, 400)
    texts = [None, "", "\n\n", "a", "a", "\n".join(lines), "\n".join([*lines[:200], *lines[205:]]), "b\nc\na\na", "é\n" * 9]
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        a, b, c = ({p for p in re.split(r"\n|(?<=[.!?]) ", t) if p} for t in (text, edited, following))
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["near_edited"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert rows[i]["near_next"] == pytest.approx(len(a & c) / len(a | c) if a | c else 1)
    assert rows[3]["fingerprint"] == rows[4]["fingerprint"] != rows[5]["fingerprint"]
    assert fingerprints.compare_with_edits(documents(spark, texts).limit(0)).count() == 0


def test_long_texts_are_compared_by_their_sketches(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_one_by_one", lambda a, b: F.lit(None).cast("int"))
    digests = [F.transform(F.sequence(F.lit(n), F.lit(n + 2999)), lambda i: F.xxhash64(i)) for n in (0, 1000)]
    sides = spark.range(1).select(digests[0].alias("a"), digests[1].alias("b"))
    a, b = F.col("a"), F.col("b")
    found = sides.select(fingerprints.likeness(a, b, fingerprints.sketch(a), fingerprints.sketch(b))).first()[0]
    assert found == pytest.approx(2000 / 4000)


def test_neighbours_meet_in_even_ranges_of_uneven_ids(spark):
    ids = [*range(-5, 995), 10**15, 2**62, 2**62 + 1]
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "id long, value string")
    sizes = rows.groupBy(fingerprints.id_range(rows, "id", 20)).count().collect()
    assert len(sizes) >= 15 and max(r["count"] for r in sizes) <= 100
    found = {r["id"]: r["next"] for r in fingerprints.with_next(rows, "id", "value", "next").collect()}
    assert found == {i: str(ids[k - 1]) for k, i in enumerate(ids)}


def test_operators_on_empty_tables(spark, vocabularies):
    none = documents(spark, ["x"]).limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert bpe_codec.encode(none, vocabularies[0]).count() == 0
    assert token_counts.token_counts(none, vocabularies[1]).count() == 0


@pytest.mark.parametrize("classifier", [toxicity, text_quality])
def test_many_labels_are_joined_with_the_same_result(spark, monkeypatch, classifier):
    texts = [" ".join(invented(i, 30) + (["zzbad"] * 3 if i % 4 == 0 else [])) for i in range(60)]
    docs = documents(spark, texts, extra=False)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id long, label int")
    scores = []
    for most in (1000, 10):
        monkeypatch.setattr(labelling, "BROADCAST_LABELS", most)
        rows = classifier.score(docs, classifier.fit(docs, labels)).orderBy("doc_id").collect()
        scores.append([r["score"] for r in rows])
    assert scores[0] == pytest.approx(scores[1])


def test_toxicity_weights_beyond_the_broadcast_bound(spark, monkeypatch):
    """Marked texts hold made-up words; some of them only begin like those that the models know."""
    texts = [" ".join(invented(i, 30) + ([f"zzbadword{i % 8}"] * 3 if i % 4 == 0 else [])) for i in range(80)]
    docs = documents(spark, [*texts, texts[0], texts[0], None, "", "Zzbadwordly said"]).withColumn("score", F.lit("own"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id long, label int")
    model = toxicity.fit(docs, labels)
    beginning = toxicity._hashes(pa.array(["zzbadwordly"]))[1][0]
    unknown = spark.createDataFrame([(int(beginning), False, 9.0)], model.weights.schema)
    model = toxicity.ToxicityModel(model.weights.union(unknown), model.scale)
    scores = []
    for most in (10**6, 1):
        monkeypatch.setattr(toxicity, "BROADCAST_WEIGHTS", most)
        rows = toxicity.score(docs, model).orderBy("doc_id").collect()
        assert [r["text"] for r in rows[:80]] == texts
        scores.append([r["score"] for r in rows])
    assert scores[0] == pytest.approx(scores[1]) and scores[0][80] == scores[0][0]
    assert scores[0][84] >= 0.3 > scores[0][82] == scores[0][83] == min(scores[0])


def test_toxicity_weights_follow_the_counts(spark):
    """Likelihoods by hand, for made-up texts: words, distinct words and beginnings of both classes."""
    texts = ["vile vile vile vile vile good", "good good fine day", "fine day good", "vilest day"]
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0), (3, 0)], "doc_id long, label int")
    toxic, ordinary = texts[0].split(), " ".join(texts[1:]).split()
    every = set(toxic) | set(ordinary)

    def likelihood(word, seen):
        kinds = len(set(seen))
        base = 1.5 / (len(every) + 0.5 * (len(every) + 1))
        share = (max((word in seen) - 0.75, 0) + 0.75 * kinds * base) / kinds
        return (max(seen.count(word) - 0.75, 0) + 0.75 * kinds * share / 2) / len(seen)

    nats = {w: np.log(likelihood(w, toxic) / likelihood(w, ordinary)) for w in every}
    expected = sorted(n for w, n in nats.items() if n > toxicity.CLEAR and w in toxic)
    weights = toxicity.fit(documents(spark, texts), labels).weights
    found = sorted(r["weight"] for r in weights.where("known and weight > 0").collect())
    assert expected and found == pytest.approx(expected)


def test_codec_forgets_encodings_beyond_its_bound(monkeypatch):
    codec = bpe_codec.BpeCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [" ".join(invented(i, 40)) for i in range(5)]
    whole = bpe_codec.TextEncoder(codec).encode(texts)
    monkeypatch.setattr(bpe_codec, "REMEMBERED_BYTES", 5000)
    encoder = bpe_codec.TextEncoder(codec)
    assert [encoder.encode([t])[0] for t in texts] == whole
    assert len(encoder._runs) < 100


def test_texts_of_one_line_are_compared_by_sentence(spark):
    texts = [" ".join(f"Sentence {n} of text {i}." for n in range(12)) for i in range(4)]
    for row in fingerprints.compare_with_edits(documents(spark, texts)).collect():
        assert 0.2 < row["near_edited"] < 0.5 and row["near_next"] == 0
