"""Every version of each accident with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadfacts.sources.feed import read_entity_records
from roadfacts.sources.schemas import ENTITY_SCHEMAS
from roadfacts.warehouse.tables import stored


def version_history(extract: DataFrame, feed: DataFrame) -> DataFrame:
    """The accident columns, ``valid_from`` and ``valid_to``, one row per version and unbroken period.

    The extract's distinct rows hold from the start (``valid_from`` NULL). From
    its delivery on, the last delivered record of an index holds alone; one that
    equals what held before just goes on. ``valid_to`` is NULL for what still holds.
    """
    columns = ENTITY_SCHEMAS["accidents"].fieldNames()
    row = F.struct(*columns)
    delivered = (
        read_entity_records(feed, "accidents")
        .where("Accident_Index is not null")
        .groupBy(F.col("Accident_Index").alias("index"), "delivered_at")
        .agg(F.max(F.struct("file_name", "line_number", row.alias("row")))["row"].alias("row"))
    )
    in_time = Window.partitionBy("index").orderBy("delivered_at")
    periods = (
        delivered.withColumns({"place": F.row_number().over(in_time), "before": F.lag("row").over(in_time)})
        .where((F.col("place") == 1) | ~F.col("row").eqNullSafe(F.col("before")))
        .select("index", "row", "place", F.col("delivered_at").alias("start"), F.lead("delivered_at").over(in_time).alias("end"))
    )
    periods = stored(periods, "periods")
    first = periods.where("place = 1").select("index", F.col("row").alias("next"), "start", "end")
    from_start = extract.select(*columns).distinct().select(F.col("Accident_Index").alias("index"), row.alias("row"))
    goes_on = F.col("row").eqNullSafe(F.col("next"))
    held = stored(
        from_start.join(first, "index", "left").select(
            "index", "row", F.when(goes_on, F.col("end")).otherwise(F.col("start")).alias("end"), goes_on.alias("goes_on")
        ),
        "held",
    )
    # A first delivery that only repeats a row of the extract starts no period of its own.
    repeats = held.where("goes_on").select("index", F.lit(1).alias("place"))
    later = periods.join(repeats, ["index", "place"], "left_anti").select("row", F.col("start").alias("valid_from"), "end")
    return (
        held.select("row", F.lit(None).cast("timestamp").alias("valid_from"), "end")
        .unionByName(later)
        .select("row.*", "valid_from", F.col("end").alias("valid_to"))
    )
