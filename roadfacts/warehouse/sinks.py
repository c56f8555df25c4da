"""Report sinks and previews.

A report is a small aggregate (one row per label), so it is gathered into one
partition, sorted there, and written as a single CSV file with a header. The
gathering happens after aggregation; the input never passes through one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadfacts.warehouse.tables import shared_folder, stored


def accidents_by_area_order() -> list[Column]:
    """Report order of accidents by area: fatal accidents descending, then label, NULL last."""
    return [F.desc("Fatal_Accidents"), F.asc_nulls_last("LocalAuthority")]


def report_folder(spark: SparkSession, name: str) -> str:
    """A new output folder for one report run, under the session's shared folder."""
    return f"{shared_folder(spark)}/reports/{name}-{uuid.uuid4().hex[:12]}"


def write_single_csv(df: DataFrame, path: str, order: list[Column | str]) -> None:
    """Replace ``path`` with one CSV data file (header first) sorted by ``order``.

    Labels keep their outer spaces, and quotes within them are doubled.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def published(report: DataFrame, name: str, order: list[Column | str]) -> DataFrame:
    """Compute a report once, write it as a single CSV file, and return its rows."""
    report = stored(report, name)
    write_single_csv(report, report_folder(report.sparkSession, name), order)
    return report


def read_report_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a single-file CSV report back with the line number of each data row.

    ``columns`` are DDL fields (``"name TYPE"``) of the leading report columns
    to return. The first data row is line 2, after the header.
    """
    lines = spark.read.text(path).withColumn("__pos", F.monotonically_increasing_id())
    numbered = lines.withColumn("line_number", F.row_number().over(Window.orderBy("__pos")).cast("int"))
    names = [c.split()[0] for c in columns]
    parsed = numbered.where(F.col("line_number") > 1).withColumn(
        "__r", F.from_csv(F.col("value"), ", ".join(columns), {"escape": '"'})
    )
    return parsed.select("line_number", *[F.col(f"__r.{n}").alias(n) for n in names])


def preview(df: DataFrame, n: int = 20, first: str = "Accident_Index") -> DataFrame:
    """The first ``n`` rows ordered by ``first``, then every other column in order.

    Ascending with NULLs first; text compares by code point. Planned as a
    top-n (each task keeps its own ``n`` best rows), not a full sort.
    """
    order = [F.asc_nulls_first(first)] + [F.asc_nulls_first(c) for c in df.columns if c != first]
    return df.orderBy(*order).limit(n)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of every table, as ``(table_name, rows)``; counting changes nothing."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name.lower()).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
