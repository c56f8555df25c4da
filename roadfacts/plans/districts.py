"""Find the district of accidents whose district code is missing or has no label.

Small areas lie within one district, so the other accidents of an area tell
where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfacts.operators.lookups import bounded_broadcast, code_list
from roadfacts.plans.reports import DISTRICT_LIST

CODE, AREA, RECOVERED = "Local_Authority_District_Code", "LSOA_of_Accident_Location", "Recovered_District_Code"


def area_districts(accidents: DataFrame, known_codes: DataFrame) -> DataFrame:
    """``(area, district)``: the known code with the most accidents in each area, the smallest on a tie."""
    votes = (
        accidents.where(F.col(AREA).isNotNull())
        .join(known_codes, CODE, "left_semi")
        .groupBy(AREA, CODE)
        .agg(F.count_distinct("Accident_Index").alias("n"))
    )
    best = F.max(F.struct("n", (-F.col(CODE).cast("int")).alias("code")))
    return votes.groupBy(AREA).agg((-best["code"]).cast("smallint").alias(RECOVERED))


def with_recovered_districts(accidents: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add ``Recovered_District_Code`` and ``recovered``, which is true for rows whose own code is not known.

    A code is known if the district list has a label for it. Rows with a known
    code have no recovered one, nor do rows whose area is missing or has no
    known code.
    """
    codes = code_list(code_lists, DISTRICT_LIST).where("Type_Code is not null and Type is not null")
    codes = bounded_broadcast(codes.select(F.col("Type_Code").alias(CODE)).distinct())
    districts = area_districts(accidents, codes)
    none = F.lit(None).cast("smallint")
    unknown = accidents.join(codes, CODE, "left_anti").select(*accidents.columns)
    # Rows without an area stay out of the join: they would all share one key.
    placed = unknown.where(F.col(AREA).isNotNull()).join(districts, AREA, "left").select(*accidents.columns, RECOVERED)
    return (
        accidents.join(codes, CODE, "left_semi")
        .select(*accidents.columns, none.alias(RECOVERED), F.lit(False).alias("recovered"))
        .unionByName(placed.withColumn("recovered", F.lit(True)))
        .unionByName(unknown.where(F.col(AREA).isNull()).withColumns({RECOVERED: none, "recovered": F.lit(True)}))
    )


def filled(rows: DataFrame) -> DataFrame:
    """The accidents with recovered codes in place of unknown ones, all else unchanged."""
    return rows.withColumn(CODE, F.coalesce(RECOVERED, CODE)).drop(RECOVERED, "recovered")
