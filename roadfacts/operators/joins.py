"""The equi-joins between accidents, vehicles and casualties.

Keys compare exactly, so case and spaces count. A casualty names its vehicle by
text, which is read as an integer ignoring surrounding spaces before it meets
the numeric vehicle number; text that is not an integer matches nothing.

The joins are plain shuffle joins on the accident index, planned by Catalyst;
with adaptive execution on, a hot index (such as the placeholder index that
carries a tenth of all vehicles) has its partition split at run time. The
accident side is joined first, so vehicles and casualties of accidents that
were never delivered are dropped before the wider casualty join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfacts.functions.columns import code_number

INDEX = "Accident_Index"
CASUALTY_VEHICLE = "__casualty_vehicle"


def copartition(df: DataFrame, partitions: int | None) -> DataFrame:
    """Optionally hash-partition a join input on the accident index."""
    if partitions:
        return df.repartition(partitions, INDEX)
    return df


def accident_vehicles(accidents: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Inner join on the accident index: one row per matching pair of rows."""
    return accidents.join(vehicles, INDEX, "inner")


def with_casualty_vehicle(casualties: DataFrame, text: str = "Vehicle_Reference") -> DataFrame:
    """Add the casualty's vehicle number read from its text reference."""
    return casualties.withColumn(CASUALTY_VEHICLE, code_number(F.col(text), "smallint"))


def vehicle_casualties(
    accident_vehicle_rows: DataFrame,
    casualties: DataFrame,
    vehicle_number: str = "Vehicle_Reference_Code",
) -> DataFrame:
    """Join casualties to joined accident-vehicle rows on index and vehicle number."""
    c = with_casualty_vehicle(casualties).withColumnRenamed(INDEX, "__c_index")
    joined = accident_vehicle_rows.join(
        c,
        (accident_vehicle_rows[INDEX] == c["__c_index"])
        & (accident_vehicle_rows[vehicle_number] == c[CASUALTY_VEHICLE]),
        "inner",
    )
    return joined.drop("__c_index", CASUALTY_VEHICLE)


def accident_casualties(accidents: DataFrame, casualties: DataFrame) -> DataFrame:
    """Inner join on the accident index, bypassing vehicles."""
    return accidents.join(casualties, INDEX, "inner")
