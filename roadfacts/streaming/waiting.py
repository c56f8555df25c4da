"""Casualties that stream in before their accident, matched once it arrives.

Each micro-batch lands its casualties and the first delivery of each accident in
tables, under the number of the batch; a batch that runs again replaces what it
landed. Then the status is worked out anew for the batch's own casualties and
for those of earlier batches whose accident it brought, and for no others. All
waiting casualties lie in tables, so a restart or a very late accident loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadfacts.sources import feed as feedmod
from roadfacts.streaming.feed_stream import feed_stream
from roadfacts.warehouse.tables import Warehouse

LANDED, ARRIVED, STATUS = "casualties_landed", "accidents_arrived", "casualty_status"
_CASUALTY = [*feedmod.FEED_KEY, "Accident_Index", "Vehicle_Reference", "Casualty_Reference"]


def statuses(casualties: DataFrame, arrived: DataFrame) -> DataFrame:
    """Add ``status`` and ``wait_seconds`` to landed casualties, from all deliveries of accidents so far."""
    first = arrived.groupBy("Accident_Index").agg(F.min("first_at").alias("first_at"))
    wait = F.floor((F.unix_micros("first_at") - F.unix_micros("delivered_at")) / 1_000_000)
    status = (
        F.when(F.col("known") | (F.col("first_at") <= F.col("delivered_at")), "known")
        .when(F.col("first_at").isNotNull(), "late")
        .otherwise("missing")
    )
    seconds = F.when(F.col("status") == "known", 0).when(F.col("status") == "late", wait).cast("long")
    rows = casualties.join(first, "Accident_Index", "left").withColumn("status", status)
    return rows.select(*_CASUALTY, "status", seconds.alias("wait_seconds"), "batch")


def match_batch(wh: Warehouse, extract: DataFrame):
    """The ``foreachBatch`` function. ``extract`` has the accidents that are known from the start."""

    def handle(batch: DataFrame, number: int) -> None:
        known = extract.where("Accident_Index is not null").select("Accident_Index", F.lit(True).alias("known")).distinct()
        casualties = feedmod.read_entity_records(batch, "casualties").select(*_CASUALTY).join(known, "Accident_Index", "left")
        mark = F.lit(number).cast("long")
        wh.replace_partitions(casualties.withColumns({"known": F.coalesce("known", F.lit(False)), "batch": mark}), LANDED, "batch")
        accidents = feedmod.read_entity_records(batch, "accidents").where("Accident_Index is not null")
        first = accidents.groupBy("Accident_Index").agg(F.min("delivered_at").alias("first_at"))
        wh.replace_partitions(first.withColumn("batch", mark), ARRIVED, "batch")

        landed, arrived = wh.table(LANDED), wh.table(ARRIVED)
        brought = arrived.where(F.col("batch") == number).select("Accident_Index")
        touched = landed.where("not known").join(brought, "Accident_Index", "left_semi").select("batch").distinct()
        batches = {number, *(r["batch"] for r in touched.collect())}  # one row per batch at most
        wh.replace_partitions(statuses(landed.where(F.col("batch").isin(batches)), arrived), STATUS, "batch")

    return handle


def start_matching(
    spark: SparkSession, feed_path: str, extract: DataFrame, wh: Warehouse, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Match all lines that have arrived, then stop; a later start goes on from there."""
    query = (
        feed_stream(spark, feed_path, files_per_batch)
        .writeStream.foreachBatch(match_batch(wh, extract))
        .option("checkpointLocation", f"{checkpoint}/waiting_casualties")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
