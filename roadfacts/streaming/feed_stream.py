"""Structured Streaming over the delivery feed.

The feed is read as a file stream of line rows. Three continuous jobs:

* :func:`start_delta_refresh` lands every micro-batch of lines in a bronze
  table (partitioned by file day and batch id, so a replayed batch replaces its
  own landing), then rebuilds the accident partitions of the days the batch
  touched from all landed lines. Restarts resume from the checkpoint; a batch
  that ran twice lands once, and a rebuilt day is the same however often it is
  rebuilt, so no record is lost or doubled.
* :func:`start_counts_by_district` keeps running distinct-accident counts per
  delivery day and district. Each batch lands its accidents by day, and only the
  days it touched are counted again, so nothing has to be kept in memory.
* :func:`start_latest_state` keeps the latest delivered version of every
  accident index in the aggregation state and merges each batch's changed
  indexes into a table bucketed by index hash.

Every query writes its state under a checkpoint folder that the caller names
(on a cluster, a folder under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadfacts.functions import columns as C
from roadfacts.plans.loads import WINNER_ORDER, delivery_summary, latest_of_files, load_days
from roadfacts.sources import feed as feedmod
from roadfacts.warehouse.tables import BUCKET_KEYS, Warehouse, dynamic_partition_overwrite, key_bucket, stored

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

LANDING_TABLE = "feed_landing"
LATEST_TABLE = "accident_latest"
COUNTED_TABLE = "accidents_counted"
COUNTS_TABLE = "accident_counts_by_district"


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed's Parquet files under ``path`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


# -- continuous daily refresh ---------------------------------------------------


def _landing_schema() -> T.StructType:
    return T.StructType(
        list(FEED_SCHEMA.fields)
        + [T.StructField("file_day", T.StringType()), T.StructField("batch_id", T.LongType())]
    )


def land_and_rebuild(wh: Warehouse, entity: str = "accidents"):
    """The ``foreachBatch`` function of the continuous daily refresh."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = feedmod.entity_lines(batch, entity).withColumns(
            {"file_day": feedmod.file_day_text(F.col("file_name")), "batch_id": F.lit(batch_id).cast("long")}
        )
        landing = _landing_schema()
        ensure_landing(wh)
        with dynamic_partition_overwrite(spark):
            lines.select(*landing.fieldNames()).write.insertInto(wh.name(LANDING_TABLE), overwrite=True)
        days = [r["file_day"] for r in lines.select("file_day").distinct().collect()]
        if not days:
            return
        landed = wh.table(LANDING_TABLE).where(F.col("file_day").isin(days)).select(*FEED_SCHEMA.fieldNames())
        load_days(wh, landed, entity, latest_of_files(delivery_summary(landed, entity)))

    return handle


def ensure_landing(wh: Warehouse) -> None:
    """The bronze table of landed lines, partitioned by file day and batch id."""
    if wh.exists(LANDING_TABLE):
        return
    empty = wh.spark.createDataFrame([], _landing_schema())
    empty.write.format(wh.fmt).partitionBy("file_day", "batch_id").saveAsTable(wh.name(LANDING_TABLE))


def start_delta_refresh(
    spark: SparkSession,
    feed_path: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Keep the day-partitioned accidents table current as feed lines arrive."""
    ensure_landing(wh)
    query = (
        feed_stream(spark, feed_path, files_per_batch)
        .writeStream.foreachBatch(land_and_rebuild(wh))
        .option("checkpointLocation", f"{checkpoint}/delta_refresh")
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


# -- running counts per district -----------------------------------------------


def count_touched_days(wh: Warehouse):
    """The ``foreachBatch`` function: land a batch's accidents, then recount the delivery days it touched."""

    def handle(batch: DataFrame, number: int) -> None:
        keys = ["delivery_day", "Local_Authority_District_Code", "Accident_Index"]
        records = feedmod.read_entity_records(batch, "accidents").withColumn("delivery_day", C.utc_date("delivered_at"))
        rows = records.select(*keys, F.lit(number).cast("long").alias("batch")).distinct()
        wh.replace_partitions(rows, COUNTED_TABLE, "delivery_day", "batch")
        landed = wh.table(COUNTED_TABLE)
        days = [r[0] for r in landed.where(F.col("batch") == number).select("delivery_day").distinct().collect()]
        if days:
            touched = landed.where(F.col("delivery_day").isin(days)).select(*keys).distinct()
            counts = touched.groupBy(*keys[:2]).agg(F.count("Accident_Index").alias("accidents"))
            wh.replace_partitions(counts, COUNTS_TABLE, "delivery_day")

    return handle


def start_counts_by_district(
    spark: SparkSession,
    feed_path: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Maintain the counts table: each batch replaces the counts of the days it touched, however late its lines are."""
    query = (
        feed_stream(spark, feed_path, files_per_batch)
        .writeStream.foreachBatch(count_touched_days(wh))
        .option("checkpointLocation", f"{checkpoint}/counts_by_district")
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


# -- latest delivered version per index -----------------------------------------


def latest_state(records: DataFrame) -> DataFrame:
    """Streaming plan: per index, the record with the greatest delivery order."""
    payload = [c for c in records.columns if c not in WINNER_ORDER and c != "Accident_Index"]
    best = (
        records.where(F.col("Accident_Index").isNotNull())
        .groupBy("Accident_Index")
        .agg(F.max(F.struct(*WINNER_ORDER, *payload)).alias("__w"))
    )
    return best.select("Accident_Index", *[F.col(f"__w.{c}").alias(c) for c in WINNER_ORDER + payload])


def merge_latest(wh: Warehouse, buckets: int | None = None):
    """``foreachBatch`` function: replace the changed indexes in their buckets.

    The first batch makes the table, with ``buckets`` or as many as its own size asks for.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = stored(batch, "latest-batch")  # used several times, and made from the state once
        if not wh.exists(LATEST_TABLE):
            number = buckets or 1 + changed.count() // BUCKET_KEYS
            changed = changed.withColumn("bucket", key_bucket("Accident_Index", number))
            wh.replace_partitions(changed.limit(0), LATEST_TABLE, "bucket")
            wh.keep_buckets(LATEST_TABLE, number)
            wh.replace_partitions(changed, LATEST_TABLE, "bucket")
            return
        changed = changed.withColumn("bucket", key_bucket("Accident_Index", wh.buckets(LATEST_TABLE)))
        current = wh.table(LATEST_TABLE)
        touched = changed.select("bucket").distinct()
        kept = current.join(F.broadcast(touched), "bucket", "left_semi").join(
            changed.select("Accident_Index"), "Accident_Index", "left_anti"
        )
        # The table is read and rewritten: store the new rows first.
        wh.replace_partitions(stored(kept.unionByName(changed), "latest-state"), LATEST_TABLE, "bucket")

    return handle


def start_latest_state(
    spark: SparkSession,
    feed_path: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    wait: bool = True,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain the latest delivered version of every accident index.

    A stream that starts small and will grow should name its number of ``buckets``.
    """
    records = feedmod.read_entity_records(feed_stream(spark, feed_path, files_per_batch), "accidents")
    query = (
        latest_state(records)
        .writeStream.outputMode("update")
        .foreachBatch(merge_latest(wh, buckets))
        .option("checkpointLocation", f"{checkpoint}/latest_state")
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)
