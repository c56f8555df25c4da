"""How road, light and weather conditions bear on severity, alone and in combination."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfacts.functions.columns import code_number
from roadfacts.warehouse.tables import stored

CONDITIONS = [
    "First_Road_Class_Code",
    "Road_Type_Code",
    "Speed_limit",
    "Junction_Detail_Code",
    "Light_Conditions_Code",
    "Weather_Conditions_Code",
    "Road_Surface_Conditions_Code",
    "Urban_or_Rural_Area_Code",
]
_EVERY_MASK = (1 << len(CONDITIONS)) - 1


# -- combinations ------------------------------------------------------------------


def _has(mask: Column, place: int) -> Column:
    return mask.bitwiseAND(F.lit(1 << place)) != 0


def _chosen(rows: DataFrame, *keep: str) -> DataFrame:
    """Each row once for every set of the conditions that it has; the others become NULL."""
    mask = F.col("mask")
    held = sum((F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(CONDITIONS)), F.lit(0))
    return (
        rows.withColumn("mask", F.explode(F.sequence(F.lit(1), F.lit(_EVERY_MASK))))
        .where(mask.bitwiseAND(held) == mask)
        .select(*keep, *[F.when(_has(mask, i), F.col(c)).alias(c) for i, c in enumerate(CONDITIONS)])
    )


def _named(mask: Column | None = None) -> Column:
    """The combination as text, or the part of it that ``mask`` chooses."""
    parts = [F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in CONDITIONS]
    return F.concat_ws(", ", *(parts if mask is None else [F.when(_has(mask, i), p) for i, p in enumerate(parts)]))


def value_counts(versions: DataFrame) -> DataFrame:
    """``(name, value, n)``: how many accidents have each value of each condition in any of their ``versions``.

    Each accident is one row, so its values are made distinct there and tasks hold no more than the counts.
    """
    held = F.transform("versions", lambda v: F.array(*[F.struct(F.lit(c).alias("name"), v[c].alias("value")) for c in CONDITIONS]))
    return (
        versions.select(F.explode(F.array_distinct(F.flatten(held))).alias("held"))
        .select("held.*")
        .where("value is not null")
        .groupBy("name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def raising_combinations(accidents: DataFrame, least_percent: int = 1) -> DataFrame:
    """Combinations of conditions whose accidents are more often serious than those of any part of the combination.

    Only combinations that ``least_percent`` hundredths of all accidents have
    are judged. Rarer single values can't be part of one, so they are left out
    first. After that, accidents with the same conditions are counted as one
    row, and the work no longer grows with the number of accidents.
    """
    codes = [F.when(F.col(c) != -1, F.col(c)).cast("int").alias(c) for c in CONDITIONS]
    serious = F.coalesce(code_number("Accident_Severity_Code").isin(1, 2), F.lit(False))
    rows = accidents.where("Accident_Index is not null").select("Accident_Index", *codes, serious.alias("serious"))
    whole = F.struct(*CONDITIONS, "serious")
    versions = stored(rows.groupBy("Accident_Index").agg(F.collect_set(whole).alias("versions")), "versions")
    any_serious = F.exists("versions", lambda v: v["serious"])
    total, all_serious = versions.agg(F.count(F.lit(1)), F.count_if(any_serious)).first()
    frequent = F.col("n") * 100 >= least_percent * total
    # At most 100 / least_percent accidents' worth of values for each condition.
    values = value_counts(versions).where(frequent).collect()
    kept = {c: [v["value"] for v in values if v["name"] == c] for c in CONDITIONS}

    def without_rare(v: Column) -> Column:
        return F.struct(*[F.when(v[c].isin(kept[c]), v[c]).alias(c) for c in CONDITIONS], v["serious"].alias("serious"))

    versions = versions.select("Accident_Index", F.array_distinct(F.transform("versions", without_rare)).alias("versions"))
    alike = versions.where("size(versions) = 1").groupBy(F.col("versions")[0].alias("v")).agg(F.count(F.lit(1)).alias("n"))
    # An accident with several rows counts once for a combination, whichever of them have it.
    mixed = versions.where("size(versions) > 1").select("Accident_Index", F.explode("versions").alias("v"))
    mixed = _chosen(mixed.select("Accident_Index", "v.*"), "Accident_Index", "serious").groupBy("Accident_Index", *CONDITIONS)
    counted = (
        _chosen(alike.select("v.*", "n"), "n", "serious")
        .unionByName(mixed.agg(F.bool_or("serious").alias("serious")).select(F.lit(1).cast("long").alias("n"), "serious", *CONDITIONS))
        .groupBy(*CONDITIONS)
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("serious"), F.col("n")).otherwise(0)).alias("serious"))
        .where(frequent)
    )
    found = stored(counted.withColumns({"combination": _named(), "share": F.col("serious") / F.col("n")}), "combinations")
    part = F.col("mask")
    parts = (
        found.withColumn("mask", F.explode(F.sequence(F.lit(1), F.lit(_EVERY_MASK))))
        .select("combination", _named(part).alias("part"))
        .where("part != combination and part != ''")
        .distinct()
        .join(found.select(F.col("combination").alias("part"), F.col("share").alias("part_share")), "part")
        .groupBy("combination")
        .agg(F.max("part_share").alias("part_share"))
    )
    base = all_serious / total if total else 0.0
    return (
        found.join(parts, "combination", "left")
        .where((F.col("share") > base) & (F.col("share") > F.coalesce("part_share", F.lit(-1.0))))
        .select(
            "combination",
            F.col("n").alias("Accidents"),
            F.col("serious").alias("Serious"),
            F.col("share").alias("Serious_Share"),
            (F.col("share") / base if base else F.lit(None).cast("double")).alias("Lift"),
        )
    )


# -- odds of single conditions -----------------------------------------------------

#: Stands for NULL among the values of a condition.
_NONE = -(2**40)


class Effects:
    """Where each value of each condition has its place among the effects; the constant comes first."""

    def __init__(self, values: dict[str, list[int]]):
        self.values = {c: np.array(sorted(v), np.int64) for c, v in values.items()}
        self.starts = dict(zip(values, np.cumsum([1, *map(len, values.values())]).tolist()))
        self.size = 1 + sum(map(len, values.values()))

    def places(self, batch: pa.RecordBatch) -> np.ndarray:
        """A row of places for each row of the batch."""
        found = [self.starts[c] + np.searchsorted(v, batch.column(c).to_numpy()) for c, v in self.values.items()]
        return np.stack([np.zeros(batch.num_rows, np.int64), *found], axis=1)


def _slopes(patterns: DataFrame, effects: Effects, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the log-likelihood; tasks add up their rows before anything is shuffled."""
    n = effects.size

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n * n + n)
        for batch in batches:
            places, rows = effects.places(batch), batch.column("n").to_numpy()
            chance = 1 / (1 + np.exp(-at[places].sum(axis=1)))
            slope = batch.column("serious").to_numpy() - rows * chance
            pairs = places[:, :, None] * n + places[:, None, :]
            weight = np.broadcast_to((rows * chance * (1 - chance))[:, None, None], pairs.shape)
            total[: n * n] += np.bincount(pairs.ravel(), weight.ravel(), n * n)
            total[n * n :] += np.bincount(places.ravel(), np.repeat(slope, places.shape[1]), n)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["place", "value"])

    out = np.zeros(n * n + n)
    for place, value in patterns.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        out[place] = value
    return out[n * n :], out[: n * n].reshape(n, n)


def severity_odds(accidents: DataFrame) -> DataFrame:
    """Per condition and value: ``(factor, value, Observations, Serious, Odds_Ratio)``, all other conditions being equal.

    A logistic regression with a constant and one effect for each value, NULL
    and -1 included. Effects are drawn to zero by half their squares, which
    settles what a constant could take over from them. Newton steps find the
    optimum; the driver holds one number for each pair of values.
    """
    severity = code_number("Accident_Severity_Code")
    codes = [F.coalesce(F.col(c).cast("long"), F.lit(_NONE)).alias(c) for c in CONDITIONS]
    patterns = (
        accidents.distinct()
        .where(severity.isin(1, 2, 3))
        .groupBy(*codes)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(severity < 3).alias("serious"))
    )
    patterns = stored(patterns, "patterns")
    by_value = (
        patterns.unpivot(["n", "serious"], CONDITIONS, "factor", "value")
        .groupBy("factor", "value")
        .agg(F.sum("n").alias("n"), F.sum("serious").alias("serious"))
        .collect()  # one row per code
    )
    effects = Effects({c: [r["value"] for r in by_value if r["factor"] == c] for c in CONDITIONS})
    total = sum(r["n"] for r in by_value if r["factor"] == CONDITIONS[0])
    serious = sum(r["serious"] for r in by_value if r["factor"] == CONDITIONS[0])
    found = np.zeros(effects.size)
    if 0 < serious < total:
        found[0] = math.log(serious / (total - serious))
        drawn = np.append(0.0, np.ones(effects.size - 1))
        for _ in range(50):
            slope, curve = _slopes(patterns, effects, found)
            step = np.linalg.solve(curve + np.diag(drawn), slope - drawn * found)
            found += step * min(1.0, 4.0 / np.abs(step).max()) if step.any() else step
            if np.abs(step).max() < 1e-9:
                break
    rows = []
    for r in by_value:
        at = effects.starts[r["factor"]] + int(np.searchsorted(effects.values[r["factor"]], r["value"]))
        value = None if r["value"] == _NONE else r["value"]
        rows.append((r["factor"], value, r["n"], r["serious"], math.exp(found[at])))
    schema = "factor string, value int, Observations long, Serious long, Odds_Ratio double"
    return accidents.sparkSession.createDataFrame(rows, schema)
