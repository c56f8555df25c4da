"""Exact distinct counts, plain, conditional and pivoted by year.

Reports count distinct keys under many conditions at once (all accidents, fatal
ones, each year, fatal per year). Written as ``count(distinct case ...)`` each
measure would make Spark copy every input row once per measure (an ``Expand``).
Instead the rows are first reduced to one row per (group, key) holding a
boolean per measure (``bool_or``), then the groups count the keys whose flag is
set (``count_if``). Both steps aggregate partially before their shuffle, so a
hot group or a hot key is collapsed map-side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfacts.functions.columns import ColumnOrName, col

# Report years of the fixed-column reports.
REPORT_YEARS = tuple(str(y) for y in range(2005, 2015))


def distinct_counts(
    df: DataFrame,
    group: Iterable[ColumnOrName],
    key: ColumnOrName,
    measures: Mapping[str, Column | None],
) -> DataFrame:
    """Per group, count distinct non-NULL ``key`` values meeting each condition.

    ``measures`` maps an output column to a condition (``None`` counts every
    key). A key counts when at least one of its rows meets the condition. A
    group whose keys are all NULL still appears, with zeros. Counts are BIGINT.
    """
    group_cols = [col(g) for g in group]
    group_names = [f"__g{i}" for i in range(len(group_cols))]
    names = list(measures)
    flags = [
        F.bool_or(F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(True)).alias(
            f"__m{i}"
        )
        for i, cond in enumerate(measures.values())
    ]
    per_key = df.groupBy(
        *[g.alias(n) for g, n in zip(group_cols, group_names)], col(key).alias("__k")
    ).agg(*flags)
    counts = [
        F.count_if(F.col("__k").isNotNull() & F.col(f"__m{i}")).alias(name)
        for i, name in enumerate(names)
    ]
    return per_key.groupBy(*group_names).agg(*counts)


def year_measures(
    date: ColumnOrName,
    years: Iterable[str],
    prefix: str,
    condition: Column | None = None,
) -> dict[str, Column]:
    """One measure per year: rows whose date text holds the year in characters 7-10."""
    from roadfacts.functions.columns import year_text

    out = {}
    for y in years:
        cond = year_text(date) == F.lit(y)
        out[f"{prefix}{y}"] = cond if condition is None else (cond & condition)
    return out


def rename_groups(df: DataFrame, names: list[str]) -> DataFrame:
    """Give the grouping columns of :func:`distinct_counts` their output names."""
    return df.withColumnsRenamed({f"__g{i}": n for i, n in enumerate(names)})
