"""From raw documents to packed training batches, in stages that can be run one by one.

Each stage takes the session, the documents that its predecessor kept and the
folder of corpus tables; all but the last return documents again, with all their
columns, whatever their names.

Null and empty texts hold nothing toxic; the quality classifier judges them by
its intercept, and they are nobody's duplicates. Documents without a label are
judged like all others. Ids must be integers and not repeat. An empty table
gives no batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfacts.llm import near_duplicates, packing, text_quality, token_counts, toxicity
from roadfacts.llm.queries import tokenizer_file
from roadfacts.llm.storage import stored, table

#: Training gains nothing from texts that share four fifths of their shingles.
SIMILAR_PERCENT = 80


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one column, which keeps its own ``score`` or ``predicted`` apart from those of a classifier."""
    return docs.select(F.struct("*").alias("document"))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models don't reject."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(docs, labels)
    return toxicity.score(_whole_rows(docs), model, "document.text").where("predicted = 0").select("document.*")


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = text_quality.fit(docs, labels)
    return text_quality.score(_whole_rows(docs), model, "document.text").where("predicted = 1").select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, which are alike from ``SIMILAR_PERCENT`` on."""
    kept = near_duplicates.near_duplicate_groups(docs, similar_percent=SIMILAR_PERCENT).where("kept")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Padded training batches of the documents."""
    return packing.pack(token_counts.token_counts(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", without_toxic),
    ("quality", of_good_quality),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` of a folder; each one's result is stored and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
