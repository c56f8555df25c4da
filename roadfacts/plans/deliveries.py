"""Reports on deliveries: what redelivered files changed, and how completely a load decodes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfacts.plans.curate import CURATED_LISTS
from roadfacts.sources import feed as feedmod
from roadfacts.sources.schemas import ENTITY_SCHEMAS

NATURAL_KEYS = {
    "accidents": ["Accident_Index"],
    "vehicles": ["Accident_Index", "Vehicle_Reference_Code"],
    "casualties": ["Accident_Index", "Vehicle_Reference", "Casualty_Reference"],
}


def superseded(feed: DataFrame) -> DataFrame:
    """Per file: superseded deliveries, and keys changed, added and removed by the latest one.

    A key is changed if an earlier delivery holds other distinct records under
    it. Records are compared by a hash of all their columns.
    """
    return reduce(DataFrame.unionByName, [_superseded(feed, entity) for entity in feedmod.ENTITIES])


def _superseded(feed: DataFrame, entity: str) -> DataFrame:
    lines = feedmod.entity_lines(feed, entity)
    files = lines.groupBy("file_name").agg(
        F.max("delivered_at").alias("latest"), (F.count_distinct("delivered_at") - 1).alias("superseded_deliveries")
    )
    own = ENTITY_SCHEMAS[entity].fieldNames()
    # A NULL adds nothing to a hash of columns, so its place is hashed too.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in own])
    records = feedmod.read_entity_records(feed, entity).select(
        "file_name", "delivered_at", F.struct(*NATURAL_KEYS[entity]).alias("key"), F.xxhash64(*own, nulls).alias("record")
    )
    held = (
        records.join(files.where("superseded_deliveries > 0"), "file_name")
        .groupBy("file_name", "key", (F.col("delivered_at") == F.col("latest")).alias("is_latest"), "delivered_at")
        .agg(F.array_sort(F.collect_set("record")).alias("records"))
        .groupBy("file_name", "key")
        .agg(
            F.max(F.when(F.col("is_latest"), F.col("records"))).alias("now"),
            F.min(F.when(~F.col("is_latest"), F.col("records"))).alias("least"),
            F.max(F.when(~F.col("is_latest"), F.col("records"))).alias("most"),
        )
    )
    changes = held.groupBy("file_name").agg(
        F.count_if((F.col("now") != F.col("least")) | (F.col("now") != F.col("most"))).alias("changed_records"),
        F.count_if(F.col("least").isNull()).alias("added_records"),
        F.count_if(F.col("now").isNull()).alias("removed_records"),
    )
    counts = ["changed_records", "added_records", "removed_records"]
    return (
        files.join(changes, "file_name", "left")
        .select("file_name", "superseded_deliveries", *counts)
        .fillna(0, counts)
    )


def decode_coverage(days: DataFrame, fact: DataFrame) -> DataFrame:
    """Per ingest day of ``days``: curated rows, those without any or some label, and those without a time."""
    missing = [F.col(label).isNull() for label in CURATED_LISTS]
    counts = fact.groupBy("ingest_day").agg(
        F.count(F.lit(1)).alias("curated_rows"),
        F.count_if(reduce(lambda a, b: a & b, missing)).alias("no_label_rows"),
        F.count_if(reduce(lambda a, b: a | b, missing)).alias("missing_label_rows"),
        F.count_if(F.col("Accident_Timestamp").isNull()).alias("no_timestamp_rows"),
    )
    return days.join(counts, "ingest_day", "left").fillna(0)
