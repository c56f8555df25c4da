"""Distinct accidents over any period, from stored daily summaries.

An accident that was recorded twice, perhaps under another date, counts once in a
period that holds both dates, so counts of single days can't be added up. A
summary therefore keeps, for each day and district, a sketch of the accident
indexes. Sketches merge into the distinct count of any longer period without
reading an accident again, and new records only need a summary of their own,
which is appended to those before.

Counts are estimates with a standard error of about 1.6 %; small ones are
practically exact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfacts.functions import columns as C
from roadfacts.operators.lookups import CodeLists, bounded_broadcast, decode_with
from roadfacts.plans.reports import DISTRICT_LIST
from roadfacts.warehouse.tables import Warehouse

SUMMARIES = "accident_day_summaries"
DISTRICT = "Local_Authority_District_Code"
#: Each sketch has up to two to the power of this many registers.
SKETCH_SIZE = 12
FATAL_CODE = 1

Period = tuple[str, dt.date, dt.date]


def day_summaries(accidents: DataFrame) -> DataFrame:
    """``(day, district code, accidents, fatal_accidents)``, the last two as sketches of accident indexes.

    Rows whose date isn't a real day are left out, as no period has them; so are rows without an index.
    """
    fatal = C.code_number("Accident_Severity_Code") == FATAL_CODE
    rows = accidents.withColumn("day", C.parsed_date("Date_Of_Accident")).where("day IS NOT NULL AND Accident_Index IS NOT NULL")
    return rows.groupBy("day", DISTRICT).agg(
        F.hll_sketch_agg("Accident_Index", SKETCH_SIZE).alias("accidents"),
        F.hll_sketch_agg(F.when(fatal, F.col("Accident_Index")), SKETCH_SIZE).alias("fatal_accidents"),
    )


def add_summaries(wh: Warehouse, accidents: DataFrame) -> DataFrame:
    """Append the summary of further records; adding the same records again changes no count."""
    day_summaries(accidents).write.format(wh.fmt).mode("append").saveAsTable(wh.name(SUMMARIES))
    return wh.table(SUMMARIES)


def years_and_winters(first: dt.date, last: dt.date) -> list[Period]:
    """The calendar years, and the winters from October to March, that hold any of these days."""
    years = [(str(y), dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in range(first.year, last.year + 1)]
    winters = [
        (f"winter {y}/{(y + 1) % 100:02d}", dt.date(y, 10, 1), dt.date(y + 1, 3, 31))
        for y in range(first.year - 1, last.year + 1)
    ]
    return [p for p in years + winters if p[1] <= last and p[2] >= first]


def distinct_in_periods(summaries: DataFrame, periods: Iterable[Period], code_lists: DataFrame) -> DataFrame:
    """Per period and district label, how many accidents and fatal accidents there were.

    ``periods`` have a name, a first and a last day; they may overlap. A pair
    without accidents has no row. Districts that share a label count as one, and
    an accident that was recorded in two counts in both.
    """
    named = summaries.sparkSession.createDataFrame(list(periods), "period string, first_day date, last_day date")
    days = named.select("period", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    rows = decode_with(summaries, DISTRICT, CodeLists(code_lists), DISTRICT_LIST, "LocalAuthority")
    merged = rows.join(bounded_broadcast(days), "day").groupBy("period", "LocalAuthority")
    return merged.agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c.title()) for c in ("accidents", "fatal_accidents")]
    )
