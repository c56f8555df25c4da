"""The stages of the pipeline on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from roadfacts.llm.storage import table


def test_stages_filter_and_pack(spark, sf_small):
    docs = table(spark, sf_small, "documents").limit(150)
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf_small), name)
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == before


def test_one_of_two_texts_with_a_similarity_of_four_fifths_stays(spark):
    """Of 96 made-up shingles each, the first two texts have 86 in common (0.81) and the last two 84 (0.78)."""
    texts = [[f"{name}{i}" for i in range(100)] for name in "aabb"]
    texts[1][90:] = [f"new{i}" for i in range(10)]
    texts[3][88:] = [f"other{i}" for i in range(12)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 2, 3]


def test_odd_documents_pass_through_all_stages(spark, sf_small, tmp_path):
    """Nulls, empty texts, a very long one and clashing columns, all made up; none is lost but for cause."""
    labels = table(spark, sf_small, "labels")
    real = table(spark, sf_small, "documents").select("doc_id", "text")
    long_text = " ".join(f"word{i}" for i in range(30_000))
    odd = spark.createDataFrame([(10**6, None), (10**6 + 1, ""), (10**6 + 2, long_text)], "doc_id long, text string")
    docs = real.unionByName(odd).withColumns({"score": F.lit("own"), "predicted": F.col("doc_id"), "document": F.lit(None).cast("int")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == ["doc_id", "text", "score", "predicted", "document"]
        assert docs.where("score != 'own' or predicted != doc_id").count() == 0
        if name == "toxicity":
            assert docs.where(f"doc_id >= {10**6}").count() == 3
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_empty_table_gives_no_batches(spark, sf_small, tmp_path):
    for name in ("documents", "labels"):
        table(spark, sf_small, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
