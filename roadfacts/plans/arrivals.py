"""What late and changing deliveries mean for the figures: code mixes by day, and accidents still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadfacts.functions import columns as C
from roadfacts.sources.schemas import ENTITY_SCHEMAS, INGEST_COLUMNS

CODE_COLUMNS = [f.name for f in ENTITY_SCHEMAS["accidents"].fields if not isinstance(f.dataType, T.StringType)]


def _values(rows: DataFrame, *keep: str) -> DataFrame:
    """How often each value occurs in each code column, NULL being a value too."""
    codes = [F.col(c).cast("int").alias(c) for c in CODE_COLUMNS]
    return (
        rows.select(*keep, *codes).unpivot(list(keep), CODE_COLUMNS, "column_name", "value").groupBy(*keep, "column_name", "value").count()
    )


def codes_against_extract(delivered: DataFrame, extract: DataFrame) -> DataFrame:
    """Per ingest day and code column, how far the delivered values are from those of the extract.

    ``new_values`` counts records with a value that the extract lacks.
    ``distance`` is 0 for equal mixes and 1 if no value is shared, NULL without an extract.
    """
    days = _values(delivered.withColumn("ingest_day", C.ingest_day(*INGEST_COLUMNS)), "ingest_day").withColumnRenamed("count", "n")
    known = _values(extract).select(F.col("column_name").alias("column"), F.col("value").alias("known"), F.col("count").alias("held"))
    total = extract.count()
    size = F.sum("n").over(Window.partitionBy("ingest_day", "column_name"))  # one row per value of a code
    rows = days.withColumn("share", F.col("n") / size).join(
        known, (F.col("column_name") == F.col("column")) & F.col("value").eqNullSafe(F.col("known")), "left"
    )
    held = F.coalesce("held", F.lit(0))
    apart = F.sum(F.abs(F.col("share") - held / max(total, 1))) + (total - F.sum(held)) / max(total, 1)
    return rows.groupBy("ingest_day", "column_name").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("empty"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & F.col("held").isNull(), F.col("n"))), F.lit(0)).alias("new_values"),
        (apart / 2 if total else F.lit(None).cast("double")).alias("distance"),
    )


def recent_estimate(delivered: DataFrame) -> DataFrame:
    """Per day, accidents reported so far and how many there will be once all records have come (chain ladder).

    An accident arrives with its first ingest day. ``Arrived_Share`` is what
    share of a day's accidents has usually arrived after as many days as have
    passed since; a day's missing ones are estimated from the average day.
    """
    rows = delivered.select(
        "Accident_Index", C.ingest_day(*INGEST_COLUMNS).alias("arrived"), C.parsed_date("Date_Of_Accident").alias("day")
    )
    first, last = rows.agg(F.min("arrived"), F.max("arrived")).first()
    days = (last - first).days if first else -1
    arrivals = (
        rows.where("Accident_Index is not null")
        .groupBy("Accident_Index", "arrived")
        .agg(F.min("day").alias("day"))
        .groupBy("Accident_Index")
        .agg(F.min(F.struct("arrived", "day")).alias("a"))
        .where((F.col("a.day") >= F.lit(first)) & (F.col("a.day") <= F.col("a.arrived")))
        .groupBy(F.date_diff("a.day", F.lit(first)).alias("x"), F.date_diff("a.arrived", "a.day").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # From here on there is a row per day and delay at most, whatever the number of accidents.
    numbers = delivered.sparkSession.range(days + 1)
    grid = numbers.select(F.col("id").cast("int").alias("x")).withColumn("d", F.explode(F.sequence(F.lit(0), F.lit(days) - F.col("x"))))
    so_far = Window.partitionBy("x").orderBy("d")
    counts = grid.join(arrivals, ["x", "d"], "left").select(
        "x", "d", F.sum(F.coalesce("n", F.lit(0))).over(so_far).alias("c"), F.coalesce("n", F.lit(0)).alias("n")
    )
    ratio = F.when(F.sum("c") > 0, (F.sum("c") - F.sum("n")) / F.sum("c")).otherwise(1.0)
    slower = Window.partitionBy(F.lit(0)).orderBy(F.desc("d"))
    shares = counts.where("d > 0").groupBy("d").agg(ratio.alias("ratio")).select("d", F.product("ratio").over(slower).alias("share"))
    reported = counts.where(F.col("d") == days - F.col("x")).select("x", (days - F.col("x") + 1).alias("d"), F.col("c").alias("Reported"))
    whole = Window.partitionBy(F.lit(0))
    share = F.coalesce("share", F.lit(1.0))
    return (
        reported.join(shares, "d", "left")
        .select(F.date_add(F.lit(first), F.col("x")).alias("accident_day"), "Reported", share.alias("Arrived_Share"))
        .withColumn("usual", F.sum("Reported").over(whole) / F.sum("Arrived_Share").over(whole))
        .select(
            "accident_day",
            "Reported",
            "Arrived_Share",
            (F.col("Reported") + (1 - F.col("Arrived_Share")) * F.col("usual")).alias("Estimated"),
        )
    )
