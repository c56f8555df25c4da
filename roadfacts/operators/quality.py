"""Data checks on the entities, the code lists and the delivery feed.

Each check is an aggregate plan. Wherever one side of a check is only used for
its keys, it is first reduced to distinct keys (an aggregate that combines
map-side), so the placeholder index that carries a tenth of all vehicles is one
row by the time it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadfacts.functions import columns as C
from roadfacts.sources import feed as feedmod
from roadfacts.sources.schemas import ENTITY_KEYS, ENTITY_SCHEMAS

INDEX = "Accident_Index"


def _presence(*tables: tuple[DataFrame, list]) -> DataFrame:
    """Union of key columns from several tables with one row-count column per table."""
    out = None
    n = len(tables)
    for i, (df, keys) in enumerate(tables):
        part = df.select(*keys, *[F.lit(1 if j == i else 0).alias(f"__t{j}") for j in range(n)])
        out = part if out is None else out.unionByName(part)
    return out


def orphan_records(accidents: DataFrame, vehicles: DataFrame, casualties: DataFrame) -> DataFrame:
    """Rows that break the accident-vehicle-casualty links, counted per kind.

    One aggregation per key level counts each table's rows per accident index
    (and per index and vehicle number); every kind is then a conditional sum
    over those counts. The per-index aggregates combine map-side, so the
    placeholder index shrinks to one row before its shuffle, and the two
    index-level results join without another exchange. All five kinds appear,
    with 0 when none.
    """
    per_index = _presence(
        (accidents, [INDEX]), (vehicles, [INDEX]), (casualties, [INDEX])
    ).groupBy(INDEX).agg(
        F.sum("__t0").alias("a"), F.sum("__t1").alias("v"), F.sum("__t2").alias("c")
    )
    number = C.code_number("Vehicle_Reference", "smallint")
    per_vehicle = _presence(
        (vehicles, [INDEX, F.col("Vehicle_Reference_Code").alias("__num")]),
        (casualties, [INDEX, number.alias("__num")]),
    ).groupBy(INDEX, "__num").agg(F.sum("__t0").alias("v"), F.sum("__t1").alias("c"))
    unmatched = (
        per_vehicle.where((F.col("c") > 0) & (F.col("__num").isNull() | (F.col("v") == 0)))
        .groupBy(INDEX)
        .agg(F.sum("c").alias("cnv"))
    )
    rows = per_index.join(unmatched, INDEX, "left").fillna(0, ["cnv"])
    a, v, c, cnv = F.col("a"), F.col("v"), F.col("c"), F.col("cnv")
    kinds = {
        "vehicle_without_accident": (v, a == 0),
        "casualty_without_accident": (c, a == 0),
        "casualty_without_vehicle": (cnv, a > 0),
        "accident_without_vehicle": (a, v == 0),
        "accident_without_casualty": (a, c == 0),
    }
    aggs = []
    for name, (count, cond) in kinds.items():
        hit = cond & (count > 0)
        aggs.append(F.coalesce(F.sum(F.when(hit, count)), F.lit(0)).cast("bigint").alias(f"{name}__rows"))
        aggs.append(F.count_if(hit).alias(f"{name}__keys"))
    totals = rows.agg(*aggs)
    stacked = ", ".join(f"'{k}', `{k}__rows`, `{k}__keys`" for k in kinds)
    return totals.selectExpr(f"stack({len(kinds)}, {stacked}) AS (kind, rows, keys)")


def duplicate_rows(df: DataFrame, name: str, key: list[str]) -> DataFrame:
    """Rows, distinct rows, repeats and keys carried by several distinct rows.

    Rows are equal when every column is equal, NULL equal to NULL (grouping
    semantics). One row, named ``name``.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_row.groupBy(*key).agg(
        F.count(F.lit(1)).alias("__distinct"), F.sum("__n").alias("__rows")
    )
    return per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("__distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("__distinct") >= 2).alias("conflicting_keys"),
    ).select(
        F.lit(name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "conflicting_keys",
    )


def duplicate_rows_report(accidents: DataFrame, vehicles: DataFrame, casualties: DataFrame) -> DataFrame:
    """:func:`duplicate_rows` for the three entities, keyed by their natural keys."""
    parts = [
        duplicate_rows(accidents, "accidents", ENTITY_KEYS["accidents"]),
        duplicate_rows(vehicles, "vehicles", ENTITY_KEYS["vehicles"]),
        duplicate_rows(casualties, "casualties", ENTITY_KEYS["casualties"]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def count_mismatch(accidents: DataFrame, vehicles: DataFrame, casualties: DataFrame) -> DataFrame:
    """Accidents whose stated vehicle or casualty count differs from the rows found."""
    stated = accidents.select(INDEX, "Number_of_Vehicles", "Number_of_Casualties").distinct()
    vehicles_found = (
        vehicles.where(F.col("Vehicle_Reference_Code").isNotNull())
        .select(INDEX, "Vehicle_Reference_Code")
        .distinct()
        .groupBy(INDEX)
        .agg(F.count(F.lit(1)).alias("vehicles_found"))
    )
    casualties_found = (
        casualties.where(F.col("Vehicle_Reference").isNotNull() & F.col("Casualty_Reference").isNotNull())
        .select(INDEX, "Vehicle_Reference", "Casualty_Reference")
        .distinct()
        .groupBy(INDEX)
        .agg(F.count(F.lit(1)).alias("casualties_found"))
    )
    rows = stated.join(vehicles_found, INDEX, "left").join(casualties_found, INDEX, "left")
    rows = rows.withColumns(
        {
            "vehicles_found": F.coalesce("vehicles_found", F.lit(0)).cast("bigint"),
            "casualties_found": F.coalesce("casualties_found", F.lit(0)).cast("bigint"),
        }
    )
    differs = (
        F.col("Number_of_Vehicles").isNull()
        | F.col("Number_of_Casualties").isNull()
        | (F.col("Number_of_Vehicles") != F.col("vehicles_found"))
        | (F.col("Number_of_Casualties") != F.col("casualties_found"))
    )
    return rows.where(differs).select(
        INDEX, "Number_of_Vehicles", "vehicles_found", "Number_of_Casualties", "casualties_found"
    )


def severity_mismatch(accidents: DataFrame, casualties: DataFrame) -> DataFrame:
    """Accidents whose severity differs from (or is missing beside) the worst casualty's."""
    stated = accidents.select(
        INDEX, C.code_number("Accident_Severity_Code", T.IntegerType()).alias("accident_severity")
    ).distinct()
    worst = (
        casualties.where(F.col("Casualty_Severity_Code").isin(1, 2, 3))
        .groupBy(INDEX)
        .agg(F.min("Casualty_Severity_Code").alias("worst_casualty_severity"))
    )
    rows = stated.join(worst, INDEX, "inner")
    return rows.where(
        F.col("accident_severity").isNull() | (F.col("accident_severity") != F.col("worst_casualty_severity"))
    ).select(INDEX, "accident_severity", "worst_casualty_severity")


def invalid_date_time(accidents: DataFrame) -> DataFrame:
    """Rows whose date, time or weekday cannot be trusted, per fault kind and year text."""
    date = F.col("Date_Of_Accident")
    time = F.col("Time_Of_Accident")
    code = F.col("Day_of_Week_Code")
    parsed = C.parsed_date(date)
    kinds = F.array_compact(
        F.array(
            F.when(date.isNull(), F.lit("date_null")),
            F.when(date.isNotNull() & parsed.isNull(), F.lit("date_invalid")),
            F.when(time.isNull(), F.lit("time_null")),
            F.when(time.isNotNull() & ~C.valid_time(time), F.lit("time_invalid")),
            F.when(code.isNull(), F.lit("weekday_null")),
            F.when(parsed.isNotNull() & code.isNotNull() & (C.weekday_code(parsed) != code), F.lit("weekday_mismatch")),
        )
    )
    rows = accidents.select(F.explode(kinds).alias("kind"), C.year_text(date).alias("year"))
    return rows.groupBy("kind", "year").agg(F.count(F.lit(1)).alias("rows"))


def code_list_findings(code_lists: DataFrame) -> DataFrame:
    """Findings on the code-list folder: names, NULL codes, repeats and label clashes."""
    cl = code_lists.select("file_name", F.col("Type_Code").cast("smallint").alias("Type_Code"), "Type")
    null_code = F.lit(None).cast("smallint")
    not_csv = (
        cl.select("file_name")
        .distinct()
        .where(~F.lower(F.col("file_name")).endswith(".csv"))
        .select(F.lit("not_csv").alias("finding"), "file_name", null_code.alias("Type_Code"))
    )
    null_codes = (
        cl.where(F.col("Type_Code").isNull())
        .select(F.lit("null_code").alias("finding"), "file_name", null_code.alias("Type_Code"))
        .distinct()
    )
    repeated = (
        cl.groupBy("file_name", "Type_Code", "Type")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select(F.lit("repeated_record").alias("finding"), "file_name", "Type_Code")
        .distinct()
    )
    conflicting = (
        cl.groupBy("file_name", "Type_Code")
        .agg(F.count_distinct(F.coalesce(F.col("Type"), F.lit("\u0000"))).alias("labels"))
        .where(F.col("labels") >= 2)
        .select(F.lit("conflicting_label").alias("finding"), "file_name", "Type_Code")
    )
    coded = cl.where(F.col("Type_Code").isNotNull() & F.col("Type").isNotNull())
    shared_labels = (
        coded.groupBy("file_name", "Type")
        .agg(F.count_distinct("Type_Code").alias("codes"))
        .where(F.col("codes") >= 2)
        .select("file_name", "Type")
    )
    shared = (
        coded.join(shared_labels, ["file_name", "Type"], "left_semi")
        .select(F.lit("shared_label").alias("finding"), "file_name", "Type_Code")
        .distinct()
    )
    return not_csv.unionByName(null_codes).unionByName(repeated).unionByName(conflicting).unionByName(shared)


def key_collisions(casualties: DataFrame, sep: str = ":") -> DataFrame:
    """Plain (separator-free) casualty keys shared by two or more separated keys."""
    parts = ["Accident_Index", "Vehicle_Reference", "Casualty_Reference"]
    rows = casualties.where(F.col(parts[0]).isNotNull() & F.col(parts[1]).isNotNull() & F.col(parts[2]).isNotNull())
    keys = rows.select(
        C.casualty_key(*parts, sep="").alias("plain_key"), C.casualty_key(*parts, sep=sep).alias("__sep")
    ).distinct()
    return (
        keys.groupBy("plain_key")
        .agg(F.count(F.lit(1)).alias("separated_keys"))
        .where(F.col("separated_keys") >= 2)
    )


def hot_keys(df: DataFrame, name: str, share: float = 0.001, key: str = INDEX) -> DataFrame:
    """Keys carrying more than ``share`` of a table's rows, with their row counts.

    The table total is a scalar subquery, so there is no cross join and
    nothing passes through the driver; per-key counts combine map-side.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return per_key.where(F.col("rows") > F.lit(share) * total).select(
        F.lit(name).alias("table_name"),
        key,
        "rows",
        (F.col("rows") / total).cast("double").alias("fraction"),
    )


# -- delivery feed -------------------------------------------------------------

EXPECTED_FIELDS = {e: len(s.fields) for e, s in ENTITY_SCHEMAS.items()}


def raw_line_count(feed: DataFrame) -> DataFrame:
    """Text lines and records of every delivery; code-list files have no header."""
    line = F.col("line")
    headerless = F.col("file_name").startswith(feedmod.CODES_FOLDER)
    is_record = (line != F.lit("")) & (headerless | (F.col("line_number") > 1))
    return feed.groupBy("file_name", "delivered_at").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_record).alias("records")
    )


def _line_faults(feed: DataFrame, entity: str) -> DataFrame:
    """Every line of one entity's deliveries, marked as record and with its fault.

    ``reason`` is ``short`` or ``long`` for a wrong field count, else
    ``bad_number`` when a non-empty numeric field is not a plain in-range
    integer, else NULL (clean, or not a record).
    """
    schema = ENTITY_SCHEMAS[entity]
    expected = EXPECTED_FIELDS[entity]
    line = F.col("line")
    is_record = (line != F.lit("")) & (F.col("line_number") > 1)
    n = feedmod.field_count(line)
    # Mapping an array of one element binds the parsed fields, so that a line is parsed once for all its tests.
    parsed = F.array(feedmod.split_fields(line, schema))
    bad_number = F.transform(parsed, lambda fields: feedmod.bad_number(fields, schema))[0]
    reason = F.when(
        is_record,
        F.when(n < expected, F.lit("short"))
        .when(n > expected, F.lit("long"))
        .when(bad_number, F.lit("bad_number")),
    )
    return feedmod.entity_lines(feed, entity).withColumns({"__record": is_record, "reason": reason})


def validate_deliveries(feed: DataFrame) -> DataFrame:
    """Structural faults per delivery of every entity file, with a pass flag."""
    parts = [
        _line_faults(feed, e)
        .groupBy("file_name", "delivered_at")
        .agg(
            F.count_if(F.col("__record")).alias("records"),
            F.count_if(F.col("line") == F.lit("")).alias("blank_lines"),
            F.count_if(F.col("reason") == "short").alias("short_rows"),
            F.count_if(F.col("reason") == "long").alias("long_rows"),
            F.count_if(F.col("reason") == "bad_number").alias("bad_number_rows"),
        )
        .withColumn("entity", F.lit(e))
        for e in feedmod.ENTITIES
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    ok = (F.col("short_rows") == 0) & (F.col("long_rows") == 0) & (F.col("bad_number_rows") == 0)
    return out.select(
        "file_name", "delivered_at", "entity", "records", "blank_lines", "short_rows", "long_rows",
        "bad_number_rows", ok.alias("ok"),
    )


def quarantined_records(feed: DataFrame) -> DataFrame:
    """Records of every delivery that cannot be loaded faithfully, with the reason."""
    parts = [
        _line_faults(feed, e)
        .where(F.col("reason").isNotNull())
        .select("file_name", "delivered_at", "line_number", "reason", "line")
        for e in feedmod.ENTITIES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def clean_records(feed: DataFrame, entity: str) -> DataFrame:
    """Typed records of one entity that passed every structural check."""
    schema = ENTITY_SCHEMAS[entity]
    clean = _line_faults(feed, entity).where(F.col("__record") & F.col("reason").isNull())
    fields = feedmod.split_fields(F.col("line"), schema)
    return clean.select(*feedmod.FEED_KEY, *feedmod.typed_fields(fields, schema))


def late_records(feed: DataFrame, on_time_days: int = 10) -> DataFrame:
    """How late accident records arrive, per UTC delivery day.

    Records are those of the latest delivery of each accidents file. The delay
    runs from a valid accident date to the UTC date of delivery.
    """
    lines = feedmod.latest_deliveries(feedmod.entity_lines(feed, "accidents"))
    records = feedmod.parse_records(lines, "accidents", keep=["delivered_at"])
    day = C.utc_date("delivered_at")
    delay = F.datediff(day, C.parsed_date("Date_Of_Accident"))
    rows = records.select(day.alias("delivery_day"), delay.alias("delay"))
    d = F.col("delay")
    return rows.groupBy("delivery_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(d.isNull()).alias("undated"),
        F.count_if(d.between(0, on_time_days)).alias("on_time"),
        F.count_if(d > on_time_days).alias("late"),
        F.count_if(d < 0).alias("future"),
        F.max(d).cast("int").alias("max_delay_days"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the checks, over the source tables by name.

_VEHICLE_NUMBER_SQL = (
    "CASE WHEN regexp_matches(c.Vehicle_Reference, '^ *[-+]?[0-9]+ *$') "
    "THEN TRY_CAST(trim(c.Vehicle_Reference) AS SMALLINT) END"
)

ORPHAN_RECORDS_SQL = f"""
WITH a AS (SELECT DISTINCT Accident_Index FROM accidents),
v AS (SELECT DISTINCT Accident_Index FROM vehicles),
vn AS (SELECT DISTINCT Accident_Index, Vehicle_Reference_Code FROM vehicles),
cs AS (SELECT DISTINCT Accident_Index FROM casualties)
SELECT 'vehicle_without_accident' AS kind, count(*) AS rows, count(DISTINCT Accident_Index) AS keys
  FROM vehicles WHERE Accident_Index NOT IN (SELECT Accident_Index FROM a)
UNION ALL SELECT 'casualty_without_accident', count(*), count(DISTINCT Accident_Index)
  FROM casualties WHERE Accident_Index NOT IN (SELECT Accident_Index FROM a)
UNION ALL SELECT 'casualty_without_vehicle', count(*), count(DISTINCT c.Accident_Index)
  FROM casualties c WHERE c.Accident_Index IN (SELECT Accident_Index FROM a)
  AND NOT EXISTS (SELECT 1 FROM vn WHERE vn.Accident_Index = c.Accident_Index
                  AND vn.Vehicle_Reference_Code = {_VEHICLE_NUMBER_SQL})
UNION ALL SELECT 'accident_without_vehicle', count(*), count(DISTINCT Accident_Index)
  FROM accidents WHERE Accident_Index NOT IN (SELECT Accident_Index FROM v)
UNION ALL SELECT 'accident_without_casualty', count(*), count(DISTINCT Accident_Index)
  FROM accidents WHERE Accident_Index NOT IN (SELECT Accident_Index FROM cs)
"""


def _duplicates_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
  (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key} HAVING count(*) >= 2))
    AS conflicting_keys"""


DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    [
        _duplicates_sql("accidents", "Accident_Index"),
        _duplicates_sql("vehicles", "Accident_Index, Vehicle_Reference_Code"),
        _duplicates_sql("casualties", "Accident_Index, Vehicle_Reference, Casualty_Reference"),
    ]
)

COUNT_MISMATCH_SQL = """
WITH s AS (SELECT DISTINCT Accident_Index, Number_of_Vehicles, Number_of_Casualties FROM accidents),
v AS (SELECT Accident_Index, count(DISTINCT Vehicle_Reference_Code) AS n FROM vehicles GROUP BY Accident_Index),
c AS (SELECT Accident_Index, count(*) AS n FROM (SELECT DISTINCT Accident_Index, Vehicle_Reference, Casualty_Reference
      FROM casualties WHERE Vehicle_Reference IS NOT NULL AND Casualty_Reference IS NOT NULL) GROUP BY Accident_Index)
SELECT s.Accident_Index, s.Number_of_Vehicles, coalesce(v.n, 0) AS vehicles_found, s.Number_of_Casualties,
       coalesce(c.n, 0) AS casualties_found
FROM s LEFT JOIN v ON s.Accident_Index = v.Accident_Index LEFT JOIN c ON s.Accident_Index = c.Accident_Index
WHERE s.Number_of_Vehicles IS NULL OR s.Number_of_Casualties IS NULL
   OR s.Number_of_Vehicles <> coalesce(v.n, 0) OR s.Number_of_Casualties <> coalesce(c.n, 0)
"""

SEVERITY_MISMATCH_SQL = """
WITH s AS (SELECT DISTINCT Accident_Index,
             CASE WHEN regexp_matches(Accident_Severity_Code, '^ *[-+]?[0-9]+ *$')
                  THEN TRY_CAST(trim(Accident_Severity_Code) AS INTEGER) END AS accident_severity FROM accidents),
w AS (SELECT Accident_Index, min(Casualty_Severity_Code) AS worst_casualty_severity FROM casualties
      WHERE Casualty_Severity_Code IN (1, 2, 3) GROUP BY Accident_Index)
SELECT s.Accident_Index, s.accident_severity, w.worst_casualty_severity
FROM s JOIN w ON s.Accident_Index = w.Accident_Index
WHERE s.accident_severity IS NULL OR s.accident_severity <> w.worst_casualty_severity
"""

INVALID_DATE_TIME_SQL = """
WITH r AS (
  SELECT Date_Of_Accident AS d, Time_Of_Accident AS t, Day_of_Week_Code AS w, substring(Date_Of_Accident, 7, 4) AS year,
         CASE WHEN regexp_matches(Date_Of_Accident, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
              THEN TRY_STRPTIME(Date_Of_Accident, '%d/%m/%Y') END AS pd
  FROM accidents),
k AS (
  SELECT 'date_null' AS kind, year FROM r WHERE d IS NULL
  UNION ALL SELECT 'date_invalid', year FROM r WHERE d IS NOT NULL AND pd IS NULL
  UNION ALL SELECT 'time_null', year FROM r WHERE t IS NULL
  UNION ALL SELECT 'time_invalid', year FROM r WHERE t IS NOT NULL AND NOT regexp_matches(t, '^([01][0-9]|2[0-3]):[0-5][0-9]$')
  UNION ALL SELECT 'weekday_null', year FROM r WHERE w IS NULL
  UNION ALL SELECT 'weekday_mismatch', year FROM r WHERE pd IS NOT NULL AND w IS NOT NULL AND dayofweek(pd) + 1 <> w)
SELECT kind, year, count(*) AS rows FROM k GROUP BY kind, year
"""

CODE_LIST_FINDINGS_SQL = """
SELECT DISTINCT 'not_csv' AS finding, file_name, CAST(NULL AS SMALLINT) AS Type_Code FROM code_lists
  WHERE NOT lower(file_name) LIKE '%.csv'
UNION ALL SELECT DISTINCT 'null_code', file_name, CAST(NULL AS SMALLINT) FROM code_lists WHERE Type_Code IS NULL
UNION ALL SELECT DISTINCT 'repeated_record', file_name, Type_Code FROM
  (SELECT file_name, Type_Code, Type FROM code_lists GROUP BY ALL HAVING count(*) >= 2)
UNION ALL SELECT 'conflicting_label', file_name, Type_Code FROM code_lists GROUP BY file_name, Type_Code
  HAVING count(DISTINCT coalesce(Type, chr(0))) >= 2
UNION ALL SELECT DISTINCT 'shared_label', c.file_name, c.Type_Code FROM code_lists c
  WHERE c.Type_Code IS NOT NULL AND c.Type IS NOT NULL AND EXISTS (
    SELECT 1 FROM code_lists o WHERE o.file_name = c.file_name AND o.Type = c.Type
      AND o.Type_Code IS NOT NULL AND o.Type_Code <> c.Type_Code)
"""

KEY_COLLISIONS_SQL = """
SELECT Accident_Index || Vehicle_Reference || Casualty_Reference AS plain_key,
       count(DISTINCT Accident_Index || ':' || Vehicle_Reference || ':' || Casualty_Reference) AS separated_keys
FROM casualties
WHERE Accident_Index IS NOT NULL AND Vehicle_Reference IS NOT NULL AND Casualty_Reference IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT Accident_Index || ':' || Vehicle_Reference || ':' || Casualty_Reference) >= 2
"""

HOT_KEYS_SQL = """
SELECT 'vehicles' AS table_name, Accident_Index, count(*) AS rows,
       count(*)::DOUBLE / (SELECT count(*) FROM vehicles) AS fraction
FROM vehicles GROUP BY Accident_Index HAVING count(*) > 0.001 * (SELECT count(*) FROM vehicles)
UNION ALL
SELECT 'casualties', Accident_Index, count(*), count(*)::DOUBLE / (SELECT count(*) FROM casualties)
FROM casualties GROUP BY Accident_Index HAVING count(*) > 0.001 * (SELECT count(*) FROM casualties)
"""
