"""Accidents that lie near each other in place and time."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadfacts.functions.columns import code_number, event_timestamp
from roadfacts.warehouse.tables import stored

EVIDENCE = [
    "First_Road_Class_Code",
    "First_Road_Number",
    "Speed_limit",
    "Junction_Detail_Code",
    "Number_of_Vehicles",
    "Number_of_Casualties",
]


#: Cells of a search are so many times as wide as its reach: wider ones need fewer copies of a row, but hold more pairs.
_CELL_REACHES = 3


def placed(accidents: DataFrame, keep: Iterable[Column | str] = ()) -> DataFrame:
    """Distinct ``Accident_Index, x, y, minute`` and ``keep``, without rows that lack an index, a place or a time.

    Places are in whole metres; ``minute`` counts from 1970 in local time.
    """
    at = event_timestamp("Date_Of_Accident", "Time_Of_Accident")
    minute = F.unix_date(F.to_date(at)).cast("long") * 1440 + F.hour(at) * 60 + F.minute(at)
    x, y = (code_number(f"Location_{side}_OSGR").cast("long") for side in ("Easting", "Northing"))
    rows = accidents.select("Accident_Index", x.alias("x"), y.alias("y"), minute.alias("minute"), *keep)
    return rows.dropna(subset=["Accident_Index", "x", "y", "minute"]).distinct()


def _beside(cells: dict[str, Column]) -> Column:
    """The cell and all around it, as an array of structs."""
    steps = [{}]
    for name in cells:
        steps = [s | {name: i} for s in steps for i in (-1, 0, 1)]
    return F.array(*[F.struct(*[(cells[n] + i).alias(n) for n, i in s.items()]) for s in steps])


def _in_reach(b: DataFrame, sides: dict[str, int], reaches: dict[str, tuple[int, int]]) -> DataFrame:
    """Each row of struct ``b`` once for every cell that lies within its reach, down and up, in each of the columns."""
    for c, side in sides.items():
        first, last = F.col(f"b.{c}") - reaches[c][0], F.col(f"b.{c}") + reaches[c][1]
        b = b.select("*", F.explode(F.sequence(F.floor(first / side), F.floor(last / side))).alias(f"cell_{c}"))
    return b


def _squared_metres(a: str, b: str) -> Column:
    east, north = F.col(f"{a}.x") - F.col(f"{b}.x"), F.col(f"{a}.y") - F.col(f"{b}.y")
    return east * east + north * north


def evidence_weights(accidents: DataFrame) -> DataFrame:
    """``(field, value, weight)``: how many bits of evidence it is that two accidents share a value."""
    values = accidents.select("Accident_Index", *[F.col(c).cast("string").alias(c) for c in EVIDENCE])
    total = accidents.agg(F.count_distinct("Accident_Index")).first()[0]
    counts = (
        values.unpivot(["Accident_Index"], EVIDENCE, "field", "value")
        .where("value is not null and value != '-1'")
        .groupBy("field", "value")
        .agg(F.count_distinct("Accident_Index").alias("n"))
    )
    return counts.select("field", "value", (-F.log2(F.col("n") / max(total, 1))).alias("weight"))


def reported_twice(accidents: DataFrame, metres: int = 2000, hours: int = 24, least_score: float = 5.0) -> DataFrame:
    """Pairs of indexes that may be one accident: ``(First_Index, Second_Index, score, metres, minutes)``.

    Rows are compared if they are near in place and time. Each field of
    ``EVIDENCE`` in which they agree adds the more, the rarer the value is.
    """
    weights = stored(evidence_weights(accidents), "weights")
    rows = placed(accidents, EVIDENCE)
    for field in EVIDENCE:
        own = weights.where(F.col("field") == field).select(F.col("value").alias("v"), F.col("weight").alias(f"{field}_weight"))
        rows = rows.join(own, F.col(field).cast("string") == F.col("v"), "left").drop("v")
    rows = stored(rows, "placed")
    # Of two rows, a is the earlier one. It stays in its cell; b is looked for in the few cells that it reaches back to.
    minutes = 60 * hours
    sides = {"x": _CELL_REACHES * metres, "y": _CELL_REACHES * metres, "minute": 2 * minutes}
    reaches = {"x": (metres, metres), "y": (metres, metres), "minute": (minutes, 0)}
    a = rows.select(F.struct("*").alias("a"), *[F.floor(F.col(c) / side).alias(f"cell_{c}") for c, side in sides.items()])
    b = _in_reach(rows.select(F.struct("Accident_Index", "x", "y", "minute", *EVIDENCE).alias("b")), sides, reaches)
    apart = F.col("b.minute") - F.col("a.minute")
    ordered = (apart > 0) | ((apart == 0) & (F.col("a.Accident_Index") < F.col("b.Accident_Index")))
    indexes = F.col("a.Accident_Index"), F.col("b.Accident_Index")
    # A field without a weight holds no value.
    score = reduce(
        Column.__add__,
        [F.when(F.col(f"a.{f}") == F.col(f"b.{f}"), F.coalesce(f"a.{f}_weight", F.lit(0.0))).otherwise(0.0) for f in EVIDENCE],
    )
    return (
        a.join(b, [f"cell_{c}" for c in sides])
        .where(ordered & (indexes[0] != indexes[1]) & (apart <= minutes))
        .where(_squared_metres("a", "b") <= metres * metres)
        .groupBy(F.least(*indexes).alias("First_Index"), F.greatest(*indexes).alias("Second_Index"))
        .agg(
            F.max(score).alias("score"),
            F.sqrt(F.min(_squared_metres("a", "b"))).alias("metres"),
            F.min(apart).cast("int").alias("minutes"),
        )
        .where(F.col("score") >= least_score)
    )


#: So many times the accidents that are asked for lie in the first circle if they are spread evenly; towns hold many more.
_FIRST_CIRCLE = 0.5


def first_radius(rows: DataFrame, k: int) -> int:
    """Metres around an accident within which to look for ``k`` others first; far outliers do not widen it."""
    n, *middle = rows.agg(F.count(F.lit(1)), *[F.percentile_approx(c, [0.05, 0.95]) for c in ("x", "y")]).first()
    area = math.prod(high - low for low, high in middle) if n else 0
    return max(math.ceil(math.sqrt(_FIRST_CIRCLE * k * area / max(n, 1) / math.pi)), 1)


def earlier_nearby(accidents: DataFrame, k: int = 5, radius: int | None = None) -> DataFrame:
    """Per fatal accident, the ``k`` nearest that happened before it: ``(Accident_Index, rank, Earlier_Accident_Index, metres)``.

    The search covers a circle of ``radius`` metres and widens it fourfold for
    the accidents that have too few neighbours yet, so that busy places cost no
    more than their surroundings. By default the first circle is the smaller,
    the denser the accidents lie, so that it holds about as many of them in a
    large table as in a small one. Ties go to the smaller index.
    """
    rows = stored(placed(accidents, [(code_number("Accident_Severity_Code") == 1).alias("fatal")]), "placed")
    asking = rows.where("fatal")
    edges = rows.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    widest = edges[1] - edges[0] + edges[3] - edges[2] if edges[0] is not None else 0
    radius = radius or first_radius(rows, k)
    found = []
    while True:
        near = stored(_earlier_within(asking, rows, radius, k), "near")
        if radius >= widest:
            found.append(near)
            break
        full = near.where(F.col("rank") == k).select("Accident_Index")
        found.append(near.join(full, "Accident_Index", "left_semi"))
        asking = stored(asking.join(full, "Accident_Index", "left_anti").select(asking.columns), "asking")
        radius = radius * 4
    return reduce(DataFrame.union, found)


def _earlier_within(asking: DataFrame, rows: DataFrame, radius: int, k: int) -> DataFrame:
    cells = {"cx": F.floor(F.col("x") / radius), "cy": F.floor(F.col("y") / radius)}
    a = asking.select(F.struct("Accident_Index", "x", "y", "minute").alias("a"), F.explode(_beside(cells)).alias("cell"))
    b = rows.select(F.struct("Accident_Index", "x", "y", "minute").alias("b"), F.struct(*[c.alias(n) for n, c in cells.items()]).alias("cell"))
    pairs = (
        a.join(b, "cell")
        .where((F.col("b.minute") < F.col("a.minute")) & (F.col("a.Accident_Index") != F.col("b.Accident_Index")))
        .where(_squared_metres("a", "b") <= radius * radius)
        .groupBy(F.col("a.Accident_Index").alias("Accident_Index"), F.col("b.Accident_Index").alias("Earlier_Accident_Index"))
        .agg(F.min(_squared_metres("a", "b")).alias("squared"))
    )
    rank = F.row_number().over(Window.partitionBy("Accident_Index").orderBy("squared", "Earlier_Accident_Index"))
    ranked = pairs.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("Accident_Index", "rank", "Earlier_Accident_Index", F.sqrt("squared").alias("metres"))
