"""Sites where accidents cluster on the ground.

Locations are linked when they lie within a distance of each other; a site is
what links connect. Locations are sorted into square cells so small that all of
one cell are linked anyway, and the links between cells are found from their
rims: of each row or column of a cell, only the outermost location can be the
nearest to a cell beyond. A busy cell thus costs no more than its outline.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfacts.functions.columns import code_number
from roadfacts.operators.components import connected_components
from roadfacts.warehouse.tables import stored


#: Blocks in which rims are compared are so many times as wide as the distance.
_BLOCK_REACHES = 4


def cluster_sites(accidents: DataFrame, distance: int = 50) -> DataFrame:
    """One row per site with two accidents or more, named by its most western, then most southern location.

    ``distance`` is in whole metres, at least 1. Rows without whole-number
    coordinates take no part; repeated rows make no difference.
    """
    side = max(math.floor(distance / math.sqrt(2)), 1)
    rows = accidents.select(
        "Accident_Index",
        code_number("Location_Easting_OSGR").cast("long").alias("x"),
        code_number("Location_Northing_OSGR").cast("long").alias("y"),
        F.coalesce(code_number("Accident_Severity_Code") == 1, F.lit(False)).alias("fatal"),
    ).where("x is not null and y is not null")
    rows = rows.groupBy("Accident_Index", "x", "y").agg(F.bool_or("fatal").alias("fatal"))
    rows = stored(rows.withColumns({"cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side)}), "located")

    # Cells in other columns are reached eastwards, those of the same column northwards.
    links = _rim_links(rows, "x", "y", distance).union(_rim_links(rows, "y", "x", distance, "cx"))
    sites = connected_components(links).withColumnRenamed("node", "cell")
    rows = (
        rows.withColumn("cell", _cell("cx", "cy"))
        .join(sites, "cell", "left")
        .withColumn("site", F.coalesce("component", "cell"))
    )
    places = rows.select("site", "x", "y").distinct().groupBy("site").agg(
        F.min(F.struct("x", "y")).alias("corner"), F.count(F.lit(1)).alias("Locations")
    )
    counts = (
        rows.groupBy("site", "Accident_Index")
        .agg(F.bool_or("fatal").alias("fatal"))
        .groupBy("site")
        .agg(
            F.count("Accident_Index").alias("Accidents"),
            F.count_if(F.col("fatal") & F.col("Accident_Index").isNotNull()).alias("Fatal_Accidents"),
        )
        .where("Accidents > 1")
    )
    return counts.join(places, "site").select(
        F.col("corner.x").cast("int").alias("Site_Easting"),
        F.col("corner.y").cast("int").alias("Site_Northing"),
        "Locations",
        "Accidents",
        "Fatal_Accidents",
    )


def _cell(cx: str, cy: str) -> Column:
    """One number for a cell."""
    return F.shiftleft(F.col(cx), 32) + F.col(cy) + F.lit(2**31)


def _in_reach(rims: DataFrame, distance: int) -> DataFrame:
    """Each rim once for every block that lies within ``distance`` ahead of its ``last`` location or beside its ``line``."""
    block = _BLOCK_REACHES * distance
    for name, first, reach in (("block_along", F.col("last"), distance), ("block_across", F.col("line") - distance, 2 * distance)):
        rims = rims.select("*", F.explode(F.sequence(F.floor(first / block), F.floor((first + reach) / block))).alias(name))
    return rims


def _rim_links(rows: DataFrame, along: str, across: str, distance: int, *same: str) -> DataFrame:
    """Pairs ``a, b`` of cells that come near, where ``b`` lies further ``along`` and is equal in ``same``.

    Rims meet in blocks much wider than ``distance``, so that few of them reach into a second block.
    """
    block = _BLOCK_REACHES * distance
    rims = rows.groupBy("cx", "cy", across).agg(F.min(along).alias("first"), F.max(along).alias("last"))
    near = rims.select(_cell("cx", "cy").alias("a"), F.col(f"c{along}").alias("own"), "last", F.col(across).alias("line"), *same)
    far = rims.select(
        _cell("cx", "cy").alias("b"),
        F.col(f"c{along}").alias("further"),
        "first",
        F.col(across).alias("other"),
        *same,
        F.floor(F.col("first") / block).alias("block_along"),
        F.floor(F.col(across) / block).alias("block_across"),
    )
    ahead, aside = F.col("first") - F.col("last"), F.col("other") - F.col("line")
    return (
        _in_reach(near, distance)
        .join(far, ["block_along", "block_across", *same])
        .where((F.col("further") > F.col("own")) & (ahead * ahead + aside * aside <= distance * distance))
        .select("a", "b")
        .distinct()
    )
