"""Incremental curation: refresh only the curated rows of accidents a delivery touched.

The curated table is partitioned by a hash bucket of the accident index. A
day's delivery names a set of accident indexes (in its accident, vehicle and
casualty records); only those indexes are re-curated, from the extract plus
every delivered day stored so far, and only the buckets holding them are
rewritten. Rows of untouched indexes in those buckets are carried over. The
rewritten buckets are stored aside first, because the table is read and replaced
in the same job.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfacts.operators.lookups import CodeLists, bounded_broadcast
from roadfacts.plans import curate
from roadfacts.plans.loads import delivery_summary, latest_of_files, load_days
from roadfacts.sources import feed as feedmod
from roadfacts.sources.schemas import ENTITY_SCHEMAS
from roadfacts.warehouse.tables import BUCKET_KEYS, Warehouse, dynamic_partition_overwrite, key_bucket, stored

CURATED_TABLE = "curated_fact_by_index"


def _entities(wh: Warehouse, extracts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each entity as its extract plus every delivered day stored so far."""
    out = {}
    for entity, extract in extracts.items():
        columns = ENTITY_SCHEMAS[entity].fieldNames()
        rows = extract.select(*columns)
        if wh.exists(entity):
            rows = rows.unionByName(wh.table(entity).select(*columns))
        out[entity] = rows
    return out


def _curated(entities: dict[str, DataFrame], lists: CodeLists, buckets: int) -> DataFrame:
    fact = curate.curated_fact(entities["accidents"], entities["vehicles"], entities["casualties"], lists)
    return fact.withColumn("index_bucket", key_bucket("Accident_Index", buckets))


def build(wh: Warehouse, extracts: dict[str, DataFrame], code_lists: DataFrame) -> DataFrame:
    """Curate everything once into the bucketed table, with as many buckets as the accidents ask for."""
    buckets = 1 + extracts["accidents"].count() // BUCKET_KEYS
    fact = _curated(_entities(wh, extracts), CodeLists(code_lists), buckets)
    fact.write.format(wh.fmt).mode("overwrite").partitionBy("index_bucket").saveAsTable(wh.name(CURATED_TABLE))
    wh.keep_buckets(CURATED_TABLE, buckets)
    return wh.table(CURATED_TABLE)


def _day_feed(feed: DataFrame, day: dt.date) -> DataFrame:
    return feed.where(feedmod.file_day_text(F.col("file_name")) == F.lit(day.strftime("%Y%m%d")))


def apply_day(
    wh: Warehouse, extracts: dict[str, DataFrame], feed: DataFrame, code_lists: DataFrame, day: dt.date
) -> DataFrame:
    """Load one delivery day and re-curate only the accidents it touched.

    Touched are the accidents of the new records and of those they replace.
    """
    day_feed = _day_feed(feed, day)
    keys = []
    for entity in feedmod.ENTITIES:
        if wh.exists(entity):
            keys.append(wh.read_day(entity, day).select("Accident_Index"))
        keys.append(feedmod.day_records(day_feed, entity).select("Accident_Index"))
    touched = reduce(DataFrame.unionByName, keys).where(F.col("Accident_Index").isNotNull()).distinct()
    touched = bounded_broadcast(stored(touched, "touched-accidents"))
    for entity in feedmod.ENTITIES:
        load_days(wh, day_feed, entity, latest_of_files(delivery_summary(day_feed, entity)))

    # Only the touched accidents' rows go into the joins.
    entities = {e: rows.join(touched, "Accident_Index", "left_semi") for e, rows in _entities(wh, extracts).items()}
    number = wh.buckets(CURATED_TABLE)
    fresh = _curated(entities, CodeLists(code_lists), number)
    current = wh.table(CURATED_TABLE)
    buckets = touched.select(key_bucket("Accident_Index", number).alias("index_bucket")).distinct()
    kept = current.join(F.broadcast(buckets), "index_bucket", "left_semi").join(
        touched, "Accident_Index", "left_anti"
    )
    merged = stored(kept.unionByName(fresh.select(*current.columns)), "curated-buckets").select(*current.columns)
    with dynamic_partition_overwrite(merged.sparkSession):
        merged.write.insertInto(wh.name(CURATED_TABLE), overwrite=True)
    for row in buckets.join(merged, "index_bucket", "left_anti").collect():  # one row per emptied bucket
        wh.spark.sql(
            f"ALTER TABLE {wh.name(CURATED_TABLE)} DROP IF EXISTS PARTITION (index_bucket = {row['index_bucket']})"
        )
    return wh.table(CURATED_TABLE)
