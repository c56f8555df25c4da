"""Warehouse tables in the Spark catalog: whole and per-day replacement.

Entity tables are partitioned by the ingest-day stamp (``IngestYear``,
``IngestMonth``, ``IngestDay``: zero-padded texts of the run date, not the event
date). A full refresh replaces a whole table; a daily refresh replaces only the
partitions of the days it carries, through dynamic partition overwrite, so a
failed write leaves the old day in place and other days are never touched.
Tables are always read back through the catalog, which keeps partition values
as text (``'01'`` stays ``'01'``).
"""

from __future__ import annotations

import contextlib
import datetime as dt
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadfacts.functions.columns import ingest_stamp, ingest_stamp_values
from roadfacts.sources.schemas import INGEST_COLUMNS

_NAME = re.compile(r"^[A-Za-z0-9_]+$")


def valid_name(name: str) -> bool:
    """Table and database names are letters, digits and underscores."""
    return bool(_NAME.match(name))


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Give a setting of the session another value, restoring it afterwards."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextlib.contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Switch the session to dynamic partition overwrite, restoring it afterwards.

    ``insertInto(..., overwrite=True)`` then replaces only the partitions present
    in the written data. Do not share the session with a concurrent writer.
    """
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        yield


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate state: ``spark.checkpoint.dir``.

    With a local master, a session that names none uses the catalog's warehouse
    folder; a cluster must name one. The result is registered as the checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new place in the shared folder and read it back, so that several uses compute it once."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A table that is rewritten bucket by bucket has about so many keys in each.
BUCKET_KEYS = 50_000


def key_bucket(key: str, buckets: int) -> Column:
    """The bucket of a key, by its hash."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class Warehouse:
    """The tables of one catalog database.

    ``fmt`` is the storage format of new tables (``parquet`` or ``orc``).
    """

    def __init__(self, spark: SparkSession, database: str, fmt: str = "parquet", location: str | None = None):
        if not valid_name(database):
            raise ValueError(f"invalid database name: {database!r}")
        self.spark = spark
        self.database = database
        self.fmt = fmt
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "roadfacts", fmt: str = "parquet") -> Warehouse:
        """A new, uniquely named database in the catalog's default location."""
        return cls(spark, f"{prefix}_{uuid.uuid4().hex[:12]}", fmt)

    def name(self, table: str) -> str:
        if not valid_name(table):
            raise ValueError(f"invalid table name: {table!r}")
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    # -- whole-table replacement -------------------------------------------------

    def overwrite(
        self,
        df: DataFrame,
        table: str,
        run_date: dt.date | None = None,
        partitioned: bool = True,
    ) -> DataFrame:
        """Replace the whole table with ``df``, stamped with ``run_date`` if given.

        Rows stored under earlier days disappear. Returns the stored table.
        """
        if run_date is not None:
            df = df.withColumns(ingest_stamp(run_date))
        writer = df.write.format(self.fmt).mode("overwrite")
        if partitioned:
            writer = writer.partitionBy(*INGEST_COLUMNS)
        writer.saveAsTable(self.name(table))
        return self.table(table)

    # -- replacement of other partitions ------------------------------------------

    def replace_partitions(self, rows: DataFrame, table: str, *partitions: str) -> None:
        """Replace the partitions that ``rows`` has rows for; a new table is made as needed."""
        if not self.exists(table):
            rows.limit(0).write.format(self.fmt).partitionBy(*partitions).saveAsTable(self.name(table))
        # A micro-batch has a session of its own; the setting must hold in the one that writes.
        with dynamic_partition_overwrite(rows.sparkSession):
            rows.select(*self.table(table).columns).write.insertInto(self.name(table), overwrite=True)

    def keep_buckets(self, table: str, buckets: int) -> None:
        """Note with the table in how many buckets its keys are dealt."""
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ('key_buckets' = '{buckets}')")

    def buckets(self, table: str) -> int:
        return int(self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)} ('key_buckets')").first()["value"])

    # -- per-day replacement -----------------------------------------------------

    def ensure_table(self, table: str, schema: T.StructType, partitioned: bool = True) -> None:
        """Create an empty table with ``schema`` unless it exists."""
        if self.exists(table):
            return
        empty = self.spark.createDataFrame([], schema)
        writer = empty.write.format(self.fmt).mode("ignore")
        if partitioned:
            writer = writer.partitionBy(*INGEST_COLUMNS)
        writer.saveAsTable(self.name(table))

    def replace_days(self, df: DataFrame, table: str, schema: T.StructType) -> None:
        """Replace the ingest days present in ``df``; other days are kept.

        ``df`` carries the ingest columns. The table is created when missing.
        Columns are selected in table order because the insert is positional.
        """
        self.ensure_table(table, schema)
        ordered = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        with dynamic_partition_overwrite(self.spark):
            ordered.write.insertInto(self.name(table), overwrite=True)

    def drop_day(self, table: str, day: dt.date) -> None:
        """Remove one ingest day if present; a missing day is not an error."""
        if not self.exists(table):
            return
        parts = ingest_stamp_values(day)
        spec = ", ".join(f"{k} = '{v}'" for k, v in parts.items())
        self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({spec})")

    def read_day(self, table: str, day: dt.date) -> DataFrame:
        """Rows stored under one ingest day: year, month and day must all match."""
        parts = ingest_stamp_values(day)
        cond = F.lit(True)
        for k, v in parts.items():
            cond = cond & (F.col(k) == F.lit(v))
        return self.table(table).where(cond)

    def day_counts(self, table: str) -> DataFrame:
        """Stored rows per ingest day, as ``(ingest_day DATE, rows BIGINT)``."""
        from roadfacts.functions.columns import ingest_day

        return (
            self.table(table)
            .groupBy(*INGEST_COLUMNS)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(ingest_day(*INGEST_COLUMNS).alias("ingest_day"), "rows")
        )
