"""Daily delivery files held as text lines, and their parsing into typed records.

The feed table has one row per text line: ``file_name``
(``<entity>_<yyyymmdd>_<batch>.csv``), ``delivered_at``, ``line_number``
(1-based within one delivery of a file) and ``line``. A delivery is the set of
lines sharing ``(file_name, delivered_at)``; a file may be delivered again later,
and then its latest delivery supersedes the earlier ones.

Parsing is a per-row expression: Spark's CSV parser (``from_csv``) splits the
line honouring double quotes, every field is read as text, and numeric columns
are then typed strictly so that a padded, non-numeric or out-of-range field
becomes NULL without losing the rest of the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadfacts.functions.columns import strict_number
from roadfacts.operators.lookups import bounded_broadcast
from roadfacts.sources.schemas import ENTITY_SCHEMAS, INGEST_COLUMNS

ENTITIES = ("accidents", "vehicles", "casualties")
FEED_KEY = ["file_name", "delivered_at", "line_number"]
CODES_FOLDER = "codes/"

# A double-quoted CSV field: quotes around any text in which "" is a quote.
QUOTED_FIELD = r'"[^"]*(?:""[^"]*)*"'
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}


def entity_of(file_name: Column) -> Column:
    """The entity named by a delivery file's prefix, else NULL."""
    out = None
    for e in ENTITIES:
        cond = file_name.startswith(f"{e}_")
        out = F.when(cond, F.lit(e)) if out is None else out.when(cond, F.lit(e))
    return out


def file_day_text(file_name: Column) -> Column:
    """The ``yyyymmdd`` day text in a delivery file's name."""
    return F.regexp_extract(file_name, r"_([0-9]{8})_", 1)


def file_day(file_name: Column) -> Column:
    """The day in a delivery file's name, as a DATE."""
    return F.try_to_date(F.nullif(file_day_text(file_name), F.lit("")), "yyyyMMdd")


def file_day_stamp(file_name: Column) -> dict[str, Column]:
    """Ingest columns (zero-padded texts) of the day in the file name."""
    d = file_day_text(file_name)
    return {
        "IngestYear": F.substring(d, 1, 4),
        "IngestMonth": F.substring(d, 5, 2),
        "IngestDay": F.substring(d, 7, 2),
    }


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes excluded."""
    return F.size(F.split(F.regexp_replace(line, QUOTED_FIELD, ""), ",", -1))


def entity_lines(feed: DataFrame, entity: str) -> DataFrame:
    """All lines of every delivery of one entity's files."""
    return feed.where(F.col("file_name").startswith(f"{entity}_"))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Keep only the lines of each file's latest delivery.

    The latest ``delivered_at`` per file is a small aggregate (one row per
    file, partially aggregated before its shuffle), which is semi-joined back.
    """
    latest = lines.groupBy("file_name").agg(F.max("delivered_at").alias("__latest"))
    latest = bounded_broadcast(latest)
    return lines.join(
        latest,
        (lines["file_name"] == latest["file_name"]) & (lines["delivered_at"] == latest["__latest"]),
        "left_semi",
    )


def record_lines(lines: DataFrame, header: bool = True) -> DataFrame:
    """Lines that are records: not empty and, when files have a header, after line 1."""
    cond = F.col("line") != F.lit("")
    if header:
        cond = cond & (F.col("line_number") > 1)
    return lines.where(cond)


def _text_schema(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` STRING" for f in schema.fields)


def split_fields(line: Column, schema: T.StructType) -> Column:
    """The line's fields as a struct of texts named after ``schema``'s columns.

    Missing trailing fields are NULL, extra fields are dropped, and empty or
    quoted-empty fields are NULL; text keeps its spaces.
    """
    return F.from_csv(line, _text_schema(schema), CSV_OPTIONS)


def typed_fields(fields: Column, schema: T.StructType) -> list[Column]:
    """Typed columns of ``schema`` from a struct of texts; invalid numbers are NULL."""
    out = []
    for f in schema.fields:
        text = fields.getField(f.name)
        if isinstance(f.dataType, T.StringType):
            out.append(text.alias(f.name))
        else:
            out.append(strict_number(text, f.dataType).alias(f.name))
    return out


def bad_number(fields: Column, schema: T.StructType) -> Column:
    """True when a non-empty numeric field is not a plain in-range integer."""
    bad = F.lit(False)
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            continue
        text = fields.getField(f.name)
        bad = bad | (text.isNotNull() & strict_number(text, f.dataType).isNull())
    return bad


def parse_records(lines: DataFrame, entity: str, keep: list[str] | None = None) -> DataFrame:
    """Typed records of one entity from its record lines.

    Returns ``keep`` columns (default: file name, delivery time and line
    number) followed by the entity's columns in order.
    """
    schema = ENTITY_SCHEMAS[entity]
    keep = FEED_KEY if keep is None else keep
    parsed = record_lines(lines).withColumn("__fields", split_fields(F.col("line"), schema))
    return parsed.select(*keep, *typed_fields(F.col("__fields"), schema))


def read_entity_records(feed: DataFrame, entity: str) -> DataFrame:
    """Every delivered record of one entity, redeliveries included."""
    return parse_records(entity_lines(feed, entity), entity)


def day_records(feed: DataFrame, entity: str) -> DataFrame:
    """Records of the latest delivery of each file, stamped with the file's day.

    This is what a daily refresh stores: the entity's columns plus
    ``IngestYear``, ``IngestMonth`` and ``IngestDay`` from the file name.
    """
    return stamped_records(latest_deliveries(entity_lines(feed, entity)), entity)


def stamped_records(lines: DataFrame, entity: str) -> DataFrame:
    """All records among one entity's lines, stamped with the day in the file's name."""
    schema = ENTITY_SCHEMAS[entity]
    return (
        record_lines(lines.withColumns(file_day_stamp(F.col("file_name"))))
        .withColumn("__fields", split_fields(F.col("line"), schema))
        .select(*typed_fields(F.col("__fields"), schema), *INGEST_COLUMNS)
    )
