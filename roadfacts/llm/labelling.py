"""Attach labels to texts without moving the texts, as long as the labels are few."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many labels are sent to where the texts are, about 20 MB; with more, the labelled texts are shuffled once.
BROADCAST_LABELS = 1_000_000


def known_labels(labels: DataFrame, id_column: str) -> DataFrame:
    """``(id, label)`` of the rows that have a label."""
    return labels.where("label is not null").select(F.col(id_column).alias("id"), F.col("label").cast("int"))


def chosen_labels(known: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labels, chosen by a hash of their ids."""
    return known.orderBy(F.xxhash64("id"), "id").limit(most)


def labelled_texts(documents: DataFrame, known: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(id, text, label)`` of the documents whose ids are in ``known``."""
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    few = known.limit(BROADCAST_LABELS + 1).count() <= BROADCAST_LABELS
    return texts.join(F.broadcast(known) if few else known, "id")
