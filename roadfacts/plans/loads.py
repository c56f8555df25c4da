"""Load jobs: full and daily refreshes of the warehouse tables.

* Full refresh: each extract replaces its whole table, stamped with the run day.
* Code-list folder: each ``.csv`` file becomes a lookup table named after it.
* Daily refresh: the latest delivery of each file replaces the partition of the
  day in its name; a day whose files hold only headers is removed.
* Replay: every delivery is applied in delivery order and logged, so a stopped
  run resumes at the first delivery not known to be complete; applying a
  delivery again changes nothing, because a day's partition is always rebuilt
  from everything delivered for that day up to that point.

One small summary of the feed, with a row per delivery, tells which deliveries
to load and which days are left without records; the lines are then read once.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadfacts.functions import columns as C
from roadfacts.sources import feed as feedmod
from roadfacts.sources.schemas import CODE_LIST, ENTITY_SCHEMAS, INGEST_COLUMNS, with_ingest
from roadfacts.warehouse.tables import Warehouse, stored, valid_name


def full_refresh(wh: Warehouse, extracts: dict[str, DataFrame], run_date: dt.date) -> DataFrame:
    """Replace each entity table whole with its extract, stamped with ``run_date``.

    Returns one row per entity: rows counted from the stored table, and the stamp.
    """
    parts = []
    stamp = C.ingest_stamp_values(run_date)
    for entity, df in extracts.items():
        kept = wh.overwrite(df.select(*ENTITY_SCHEMAS[entity].fieldNames()), entity, run_date)
        parts.append(
            kept.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(entity).alias("entity"), "rows", *[F.lit(v).alias(k) for k, v in stamp.items()]
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class InvalidCodeListNames(ValueError):
    """Code-list file names that do not give valid, distinct table names."""


def code_list_table_names(file_names: list[str]) -> dict[str, str]:
    """Map each ``.csv`` file (any case) to its table name; other files are skipped.

    The table name is the file name without its final ``.csv``, in lower case.
    Raises when a name is not letters, digits and underscores, or two files
    give the same name.
    """
    names: dict[str, str] = {}
    bad = []
    for f in sorted(file_names):
        if not f.lower().endswith(".csv"):
            continue
        t = f[: -len(".csv")].lower()
        if not valid_name(t) or t in names.values():
            bad.append(f)
        names[f] = t
    if bad:
        raise InvalidCodeListNames(f"invalid or clashing code-list names: {bad}")
    return names


def load_code_list_folder(wh: Warehouse, code_lists: DataFrame) -> DataFrame:
    """One lookup table per ``.csv`` file of the folder; returns rows per table.

    Every name is checked before anything is written. Rows are stored as
    given, repeats and NULLs included.
    """
    files = [r["file_name"] for r in code_lists.select("file_name").distinct().collect()]
    names = code_list_table_names(files)
    parts = []
    for file_name, table_name in names.items():
        rows = code_lists.where(F.col("file_name") == F.lit(file_name)).select(
            *[F.col(f.name).cast(f.dataType) for f in CODE_LIST.fields]
        )
        kept = wh.overwrite(rows, table_name, partitioned=False)
        parts.append(kept.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table_name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loaded_code_lists(wh: Warehouse, file_names: list[str]) -> DataFrame:
    """The lookup tables of these files as one table again, each record with the name of its file."""
    parts = [
        wh.table(table).select(F.lit(file_name).alias("file_name"), *CODE_LIST.fieldNames())
        for file_name, table in code_list_table_names(file_names).items()
    ]
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True, order=True)
class Delivery:
    """One delivery of one file; ``micros`` is its time since 1970."""

    micros: int
    file_name: str
    entity: str
    day: dt.date
    records: int


def delivery_summary(feed: DataFrame, *entities: str) -> list[Delivery]:
    """The deliveries of some entities (default: all) in order of time and file name, with their record counts."""
    name = F.col("file_name")
    found = (
        feed.where(feedmod.entity_of(name).isin(*(entities or feedmod.ENTITIES)))
        .groupBy(F.unix_micros("delivered_at").alias("micros"), "file_name")
        .agg(F.count_if((F.col("line") != "") & (F.col("line_number") > 1)).alias("records"))
        .select("micros", "file_name", feedmod.entity_of(name), feedmod.file_day(name), "records")
    )
    return sorted(Delivery(*row) for row in found.collect())


def latest_of_files(deliveries: Iterable[Delivery]) -> list[Delivery]:
    """The last delivery of each file; ``deliveries`` come in order."""
    return list({d.file_name: d for d in deliveries}.values())


#: With more files than this, only the times of delivery limit what is read of the feed.
NAMED_FILES = 1000


def _reaches(chosen: list[Delivery]) -> Column:
    """A filter that the scan of the feed itself can use to skip what no chosen delivery has."""
    times, names = [d.micros for d in chosen], sorted({d.file_name for d in chosen})
    wanted = F.col("delivered_at").between(*(F.timestamp_micros(F.lit(t)) for t in (min(times), max(times))))
    return wanted & F.col("file_name").isin(names) if len(names) <= NAMED_FILES else wanted


#: A task parses about so many lines of a load.
TASK_LINES = 20_000


def _spread(lines: DataFrame, chosen: list[Delivery]) -> DataFrame:
    """Deal the lines to tasks by their number; a delivery goes to no more tasks, and so files, than its size needs."""
    tasks = math.ceil(sum(d.records for d in chosen) / TASK_LINES)
    if tasks < 2:
        return lines
    shares = math.ceil(max(d.records for d in chosen) / TASK_LINES)
    return lines.repartition(tasks, "micros", "file_name", F.pmod("line_number", F.lit(shares)))


def load_days(wh: Warehouse, feed: DataFrame, entity: str, chosen: list[Delivery]) -> None:
    """Replace the days of the ``chosen`` deliveries of one entity by their records.

    Days for which no chosen delivery has a record are removed.
    """
    filled = {d.day for d in chosen if d.records}
    schema = with_ingest(ENTITY_SCHEMAS[entity])
    wh.ensure_table(entity, schema)
    if filled:
        keys = [(d.micros, d.file_name) for d in chosen if d.records]
        wanted = wh.spark.createDataFrame(keys, "micros bigint, file_name string")
        lines = (
            feed.where(_reaches(chosen))
            .withColumn("micros", F.unix_micros("delivered_at"))
            .join(F.broadcast(wanted), ["micros", "file_name"], "left_semi")
        )
        wh.replace_days(feedmod.stamped_records(_spread(lines, chosen), entity), entity, schema)
    for day in sorted({d.day for d in chosen} - filled):
        wh.drop_day(entity, day)


def delta_refresh(wh: Warehouse, feed: DataFrame, entity: str) -> DataFrame:
    """Apply every delivery day of one entity; return the stored rows.

    The days present in the deliveries are replaced in one dynamic-overwrite
    write; days delivered with header-only files are dropped. Applying the
    same deliveries again, or in another order, gives the same table.
    """
    load_days(wh, feed, entity, latest_of_files(delivery_summary(feed, entity)))
    return wh.table(entity)


def refresh_day(wh: Warehouse, feed: DataFrame, day_deliveries: list[Delivery]) -> None:
    """One daily run: replace a day in every entity that has deliveries for it; all other days stay."""
    for entity in sorted({d.entity for d in day_deliveries}):
        load_days(wh, feed, entity, latest_of_files(d for d in day_deliveries if d.entity == entity))


def stored_days(wh: Warehouse) -> DataFrame:
    """Rows and distinct accident indexes per entity and ingest day."""
    parts = [
        wh.table(e)
        .groupBy(C.ingest_day(*INGEST_COLUMNS).alias("ingest_day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("Accident_Index").alias("accident_indexes"))
        .select(F.lit(e).alias("entity"), "ingest_day", "rows", "accident_indexes")
        for e in feedmod.ENTITIES
    ]
    return reduce(DataFrame.unionByName, parts)


def delta_refresh_all(wh: Warehouse, feed: DataFrame) -> dict[str, DataFrame]:
    return {e: delta_refresh(wh, feed, e) for e in feedmod.ENTITIES}


# -- replay with a progress log ------------------------------------------------

PROGRESS_TABLE = "delivery_progress"
PROGRESS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("applied_at", T.TimestampType()),
    ]
)


def completed(wh: Warehouse) -> set[tuple[int, str]]:
    """Time and file name of every delivery that is logged as complete."""
    if not wh.exists(PROGRESS_TABLE):
        return set()
    return {tuple(r) for r in wh.table(PROGRESS_TABLE).select(F.unix_micros("delivered_at"), "file_name").collect()}


def independent_runs(pending: list[Delivery]) -> list[list[Delivery]]:
    """Cut ordered deliveries into runs in which no two touch the same day of the same entity."""
    runs: list[list[Delivery]] = []
    touched: set = set()
    for d in pending:
        if not runs or (d.entity, d.day) in touched:
            runs.append([])
            touched = set()
        runs[-1].append(d)
        touched.add((d.entity, d.day))
    return runs


def apply_run(wh: Warehouse, feed: DataFrame, earlier: list[Delivery], run: list[Delivery], log: bool = True) -> None:
    """Apply deliveries that touch different days, each as if on its own, then log each of them.

    A touched day is rebuilt from the last delivery of each of its files among
    ``earlier`` and ``run``, so a delivery applied twice leaves the table as applied once.
    """
    for entity in sorted({d.entity for d in run}):
        days = {d.day for d in run if d.entity == entity}
        own = [d for d in (*earlier, *run) if d.entity == entity and d.day in days]
        load_days(wh, feed, entity, latest_of_files(own))
    if log:
        wh.ensure_table(PROGRESS_TABLE, PROGRESS, partitioned=False)
        done = wh.spark.createDataFrame([(d.file_name, d.micros) for d in run], "file_name string, micros bigint")
        done.select("file_name", F.timestamp_micros("micros"), F.current_timestamp()).coalesce(1).write.insertInto(
            wh.name(PROGRESS_TABLE)
        )


def replay(wh: Warehouse, feed: DataFrame, stop_after: int | None = None) -> None:
    """Apply every delivery in order of time and file name, resuming at the first that isn't logged.

    Deliveries in a row that touch different days are written together.
    ``stop_after`` ends the call after that many deliveries, as a stop would.
    """
    every = delivery_summary(feed)
    done = completed(wh)
    first = next((i for i, d in enumerate(every) if (d.micros, d.file_name) not in done), len(every))
    end = len(every) if stop_after is None else min(first + stop_after, len(every))
    for run in independent_runs(every[first:end]):
        apply_run(wh, feed, every[:first], run)
        first += len(run)


def entity_day_counts(wh: Warehouse) -> DataFrame:
    """Stored rows per entity and ingest day."""
    parts = [
        wh.day_counts(e).select(F.lit(e).alias("entity"), "ingest_day", "rows")
        for e in feedmod.ENTITIES
        if wh.exists(e)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile(wh: Warehouse, feed: DataFrame, tolerance: int = 2) -> DataFrame:
    """Per entity and delivery day: file lines and records against stored rows."""
    parts = []
    for entity in feedmod.ENTITIES:
        lines = feedmod.latest_deliveries(feedmod.entity_lines(feed, entity))
        is_record = (F.col("line") != F.lit("")) & (F.col("line_number") > 1)
        files = lines.groupBy(feedmod.file_day(F.col("file_name")).alias("ingest_day")).agg(
            F.count(F.lit(1)).alias("file_lines"), F.count_if(is_record).alias("file_rows")
        )
        if wh.exists(entity):
            loaded = wh.day_counts(entity).withColumnRenamed("rows", "table_rows")
        else:
            loaded = wh.spark.createDataFrame([], "ingest_day date, table_rows bigint")
        rows = files.join(loaded, "ingest_day", "left").withColumn(
            "table_rows", F.coalesce("table_rows", F.lit(0)).cast("bigint")
        )
        diff = F.col("file_rows") - F.col("table_rows")
        parts.append(
            rows.select(
                F.lit(entity).alias("entity"),
                "ingest_day",
                "file_lines",
                "file_rows",
                "table_rows",
                diff.alias("difference"),
                (F.abs(diff) <= F.lit(tolerance)).alias("ok"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- merging delivered records into the extract ---------------------------------

WINNER_ORDER = ["delivered_at", "file_name", "line_number"]


def latest_versions(records: DataFrame, key: str = "Accident_Index") -> DataFrame:
    """One record per key: greatest delivery time, then file name, then line.

    A ``max`` over a struct led by the ordering columns: it combines map-side,
    so a key delivered many times never gathers in one task.
    """
    payload = [c for c in records.columns if c != key and c not in WINNER_ORDER]
    best = records.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(*WINNER_ORDER, *payload)).alias("__w")
    )
    return best.select(key, *[F.col(f"__w.{c}").alias(c) for c in WINNER_ORDER + payload])


def upsert_from_feed(extract: DataFrame, feed: DataFrame) -> DataFrame:
    """The extract with every delivered index replaced by its latest delivered version."""
    columns = ENTITY_SCHEMAS["accidents"].fieldNames()
    winners = stored(latest_versions(feedmod.read_entity_records(feed, "accidents")), "latest-versions")
    kept = extract.select(*columns).join(winners.select("Accident_Index"), "Accident_Index", "left_anti")
    return kept.withColumn("source", F.lit("extract")).unionByName(
        winners.select(*columns).withColumn("source", F.lit("feed"))
    )
