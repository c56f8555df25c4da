"""The jobs over a folder of corpus tables: what they hold out, choose and digest. All rows are made up."""

from __future__ import annotations

import hashlib
import random
from zlib import crc32

import pytest

from roadfacts.llm import queries

WORDS = [f"w{i}" for i in range(60)]


def made_up(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def folder_of(spark, path, **tables) -> str:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize(("job", "label", "folds", "kept_out"), [("scored_quality", 1, 5, 0), ("scored_toxicity", 2, 4, 2)])
def test_labels_of_held_out_documents_are_never_learned(spark, tmp_path, job, label, folds, kept_out):
    documents = [(i, made_up(i, 25) + (" zzmark zzsign" if i % 3 == 0 else "")) for i in range(80)]
    held_out = {i for i in range(80) if crc32(str(i).encode()) % folds == kept_out}
    scores = []
    for name, turned in (("right", False), ("turned", True)):
        labels = [[i, int(i % 3 == 0), int(i % 3 == 0)] for i in range(80)]
        for row in labels:
            if turned and row[0] in held_out:
                row[label] = 1 - row[label]
        folder = folder_of(
            spark,
            tmp_path / name,
            documents=(documents, "doc_id long, text string"),
            labels=(labels, "doc_id long, quality int, toxic int"),
        )
        rows = getattr(queries, job)(spark, folder).collect()
        assert {r["doc_id"] for r in rows if r["held_out"]} == held_out
        assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
        scores.append({r["doc_id"]: r["score"] for r in rows})
    assert scores[0] == pytest.approx(scores[1])


def test_contaminated_documents_name_their_items_by_digest(spark, tmp_path):
    passages = {i: made_up(100 + i, 14) for i in (2, 10)}
    texts = {1: f"{passages[2]} and {passages[10].upper()}", 2: "clean", 3: None, 4: f"x {passages[10]}"}
    folder = folder_of(
        spark,
        tmp_path,
        documents=(list(texts.items()), "doc_id long, text string"),
        benchmark=(list(passages.items()), "item_id long, text string"),
    )
    got = {r[0]: tuple(r)[1:] for r in queries.contaminated_documents(spark, folder).collect()}

    def digest(items):
        return hashlib.sha256(items.encode()).hexdigest()

    assert got == {
        1: (29, 28, 2, digest("10,2"), True),
        2: (1, 0, 0, digest(""), False),
        3: (0, 0, 0, digest(""), False),
        4: (15, 14, 1, digest("10"), True),
    }


def test_every_hundredth_vector_asks(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)], i % 10) for i in range(400)]
    folder = folder_of(spark, tmp_path, embeddings=(rows, "vec_id long, embedding array<float>, label int"))
    near = queries.neighbouring_vectors(spark, folder).collect()
    assert {r["query_id"] for r in near} == {0, 100, 200, 300} and len(near) == 40
    moved = {i: (label + 1) % 10 if i % 7 == 0 else label for i, _, label in rows}
    hard = queries.hard_negative_vectors(spark, folder).collect()
    assert hard and {r["anchor_id"] for r in hard} <= {0, 100, 200, 300}
    assert all(moved[r["positive_id"]] == moved[r["anchor_id"]] != moved[r["negative_id"]] for r in hard)
