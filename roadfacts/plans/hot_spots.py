"""Grid cells where accidents are significantly frequent together with their neighbours (Getis and Ord's Gi*)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfacts.functions.columns import code_number
from roadfacts.warehouse.tables import stored


def hot_spots(accidents: DataFrame, size: int = 1000) -> DataFrame:
    """One row per cell of ``size`` metres that has an accident, with the standard score of its neighbourhood.

    The neighbourhood is the cell and those around it that have accidents too.
    Rows without whole-number coordinates take no part, repeated rows make no
    difference, and an accident recorded in several cells counts in each.
    """
    east, north = (F.floor(code_number(f"Location_{side}_OSGR") / size) for side in ("Easting", "Northing"))
    cells = (
        accidents.select("Accident_Index", east.alias("x"), north.alias("y"))
        .where("x is not null and y is not null and Accident_Index is not null")
        .distinct()
        .groupBy("x", "y")
        .agg(F.count(F.lit(1)).alias("accidents"))
    )
    cells = stored(cells, "cells")
    square = F.col("accidents").cast("decimal(38,0)") * F.col("accidents")
    n, total, squares = (int(v or 0) for v in cells.agg(F.count(F.lit(1)), F.sum("accidents"), F.sum(square)).first())
    mean = total / n if n else 0.0
    # In whole numbers, equal counts have a spread of exactly 0.
    spread = math.sqrt(n * squares - total * total) / n if n else 0.0

    # Each cell tells its count to all nine places around it; one where no accident happened hears no count of its own.
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    told = cells.withColumn("step", F.explode(steps)).groupBy(
        (F.col("x") + F.col("step.i")).alias("x"), (F.col("y") + F.col("step.j")).alias("y")
    )
    around = told.agg(
        F.max(F.when((F.col("step.i") == 0) & (F.col("step.j") == 0), F.col("accidents"))).alias("Accidents"),
        F.sum("accidents").alias("Nearby_Accidents"),
        F.count(F.lit(1)).alias("w"),
    ).where("Accidents is not null")
    w = F.col("w")
    divisor = F.lit(spread) * F.sqrt((n * w - w * w) / max(n - 1, 1))
    return around.select(
        (F.col("x") * size).cast("int").alias("Cell_Easting"),
        (F.col("y") * size).cast("int").alias("Cell_Northing"),
        "Accidents",
        "Nearby_Accidents",
        F.when(divisor > 0, (F.col("Nearby_Accidents") - w * mean) / divisor).alias("Z_Score"),
    )
