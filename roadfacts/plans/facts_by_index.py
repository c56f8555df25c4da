"""Facts stored by accident index, so that curating them again moves no rows.

Accidents, vehicles and casualties lie in tables with equally many buckets, dealt
by the hash of the accident index. Rows that join are then read by one task, and
neither join of the curated fact shuffles anything.

An index with more rows than half an average bucket would burden a single task.
The rows of such indexes, and those without an index, lie in plain tables beside;
they are joined by an ordinary shuffle, which adaptive execution splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfacts.operators.joins import INDEX
from roadfacts.operators.lookups import CodeLists
from roadfacts.plans import curate
from roadfacts.sources.feed import ENTITIES
from roadfacts.sources.schemas import ENTITY_SCHEMAS
from roadfacts.warehouse.tables import Warehouse, session_setting, stored

#: A bucket of the largest table has about so many rows.
BUCKET_ROWS = 1_000_000
#: Spark accepts no more buckets, unless it is set to.
MOST_BUCKETS = 100_000

#: Casualties join on index and vehicle number; with this setting, buckets by the index alone do for that.
JOIN_IN_BUCKETS = ("spark.sql.requireAllClusterKeysForCoPartition", "false")

BUCKETED, BESIDE = "by_index", "beside"


def _frequent(rows: DataFrame, buckets: int) -> DataFrame:
    """Indexes with more rows than half an average bucket: twice as many as buckets at most."""
    counts = rows.where(F.col(INDEX).isNotNull()).groupBy(INDEX).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") * 2 * buckets > rows.count()).select(INDEX)


def store(wh: Warehouse, extracts: dict[str, DataFrame], buckets: int | None = None) -> int:
    """Replace the stored facts with the extracts, whole; returns the number of buckets.

    Without ``buckets``, their number follows the size of the largest extract and
    of the cluster.
    """
    if buckets is None:
        largest = max(df.count() for df in extracts.values())
        buckets = min(max(wh.spark.sparkContext.defaultParallelism, 1 + largest // BUCKET_ROWS), MOST_BUCKETS)
    frequent = reduce(DataFrame.unionByName, [_frequent(df, buckets) for df in extracts.values()]).distinct()
    frequent = F.broadcast(stored(frequent, "frequent-indexes"))
    for entity, df in extracts.items():
        rows = df.select(*ENTITY_SCHEMAS[entity].fieldNames())
        (
            rows.where(F.col(INDEX).isNotNull())
            .join(frequent, INDEX, "left_anti")
            .repartition(buckets, INDEX)  # one file for each bucket
            .write.format(wh.fmt)
            .mode("overwrite")
            .bucketBy(buckets, INDEX)
            .sortBy(INDEX)
            .saveAsTable(wh.name(f"{entity}_{BUCKETED}"))
        )
        beside = rows.join(frequent, INDEX, "left_semi").unionByName(rows.where(F.col(INDEX).isNull()))
        wh.overwrite(beside, f"{entity}_{BESIDE}", partitioned=False)
    return buckets


def curated_part(wh: Warehouse, part: str, lists: CodeLists, sep: str = ":") -> DataFrame:
    """The curated fact of the bucketed tables or of those beside."""
    return curate.curated_fact(*(wh.table(f"{entity}_{part}") for entity in ENTITIES), lists, sep=sep)


def curate_stored(wh: Warehouse, code_lists: DataFrame, sep: str = ":") -> DataFrame:
    """Curate all stored rows into the table ``curated_fact``; it equals one made from the extracts."""
    lists = CodeLists(code_lists)
    beside = stored(curated_part(wh, BESIDE, lists, sep), "curated-beside")
    with session_setting(wh.spark, *JOIN_IN_BUCKETS):
        fact = curated_part(wh, BUCKETED, lists, sep).unionByName(beside)
        return wh.overwrite(fact, "curated_fact", partitioned=False)
