"""Jobs over a folder of corpus tables, one function per job: ``job(spark, folder)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfacts.llm import (
    bpe_codec,
    decontamination,
    fingerprints,
    hard_negatives,
    near_duplicates,
    packing,
    target_sampling,
    text_quality,
    token_counts,
    toxicity,
    url_blocking,
    vector_search,
    warc,
)
from roadfacts.llm.storage import table
from roadfacts.warehouse.tables import shared_folder

#: Documents with more tokens than this do not fit one training sequence.
SEQUENCE_TOKENS = 1024
#: The time that archive records state.
ARCHIVE_DATE = "2024-01-01T00:00:00Z"

PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with the one document that stays."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def encoded_and_decoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    vocabulary = tokenizer_file("word_bpe_49k.json")
    decoded = bpe_codec.decode(bpe_codec.encode(table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counts = token_counts.token_counts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; a fifth of the ids is held out from learning."""
    documents, fold = table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5
    labels = table(spark, folder, "labels").where(fold != 0).select("doc_id", F.col("quality").alias("label"))
    scored = text_quality.score(documents, text_quality.fit(documents, labels))
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", "predicted")


def scored_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the ids is held out from learning."""
    documents, fold = table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4
    labels = table(spark, folder, "labels").where(fold != 2).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(documents, toxicity.fit(documents, labels))
    return scored.select("doc_id", (fold == 2).alias("held_out"), "score", "predicted")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page, with blocks carried over to aliases."""
    pages = table(spark, folder, "pages")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_blocking.judge(pages, rules, url_blocking.declared_links(pages))


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited form and with its neighbour."""
    return fingerprints.compare_with_edits(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives in the shared folder and read the archives back."""
    archives = warc.write_archives(
        table(spark, folder, "pages"), f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}", ARCHIVE_DATE
    )
    return warc.read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def neighbouring_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    return vector_search.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into padded training batches by its number of tokens."""
    counts = token_counts.token_counts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(counts)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and in those of which items."""
    found = decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def hard_negative_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector and its positives, among all vectors.

    Every seventh vector first moves to the next of the ten classes, which makes mislabelled rows to mine.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark texts and draw a twentieth."""
    drawn = target_sampling.draw(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
