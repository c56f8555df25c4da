"""Delivery-file parsing, validation, day replacement and reconciliation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadfacts.operators import quality
from roadfacts.plans import loads
from roadfacts.sources import feed as feedmod
from roadfacts.sources import parameters
from roadfacts.sources.schemas import ACCIDENTS, with_ingest
from roadfacts.warehouse.tables import Warehouse

SMALL = T.StructType(
    [T.StructField("k", T.StringType()), T.StructField("n", T.ShortType()), T.StructField("v", T.StringType())]
)


def test_dirty_fields(spark):
    lines = ["a,1,p", "b,oops,q", "c,40000,r", "d,4", "e,5,s,extra", 'f,,""', "g, 7, t ", 'h,-1,"u,v"', 'i,2,"x""y"']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    fields = feedmod.split_fields(F.col("line"), SMALL)
    got = [tuple(r) for r in df.select(*feedmod.typed_fields(fields, SMALL)).collect()]
    assert got == [
        ("a", 1, "p"), ("b", None, "q"), ("c", None, "r"), ("d", 4, None), ("e", 5, "s"),
        ("f", None, None), ("g", None, " t "), ("h", -1, "u,v"), ("i", 2, 'x"y'),
    ]
    counts = [r[0] for r in df.select(feedmod.field_count(F.col("line"))).collect()]
    assert counts == [3, 3, 3, 2, 4, 3, 3, 3, 3]


def _feed(spark, rows):
    return spark.createDataFrame(rows, "file_name string, delivered_at timestamp, line_number int, line string")


def _accident_line(index: str, severity: str = "3", extra: str = "") -> str:
    fields = [index] + ["1"] * 31
    fields[6] = severity
    fields[9] = "01/07/2015"
    fields[11] = "08:00"
    return ",".join(fields) + extra


@pytest.fixture()
def feed(spark):
    t1 = dt.datetime(2015, 7, 1, 2, 0)
    t2 = dt.datetime(2015, 7, 2, 2, 0)
    t3 = dt.datetime(2015, 7, 3, 2, 0)
    header = "Accident_Index,rest"
    rows = [
        ("accidents_20150701_AA.csv", t1, 1, header),
        ("accidents_20150701_AA.csv", t1, 2, _accident_line("X1")),
        ("accidents_20150701_AA.csv", t1, 3, ""),
        ("accidents_20150701_AA.csv", t1, 4, _accident_line("X2", " 7")),
        ("accidents_20150701_AA.csv", t1, 5, "X3,1,2"),
        ("accidents_20150702_AA.csv", t2, 1, header),
        ("accidents_20150702_AA.csv", t2, 2, _accident_line("Y1")),
        ("accidents_20150702_AA.csv", t2, 3, _accident_line("Y1")),
        # Redelivery a day later replaces the first delivery of the same file.
        ("accidents_20150701_AA.csv", t3, 1, header),
        ("accidents_20150701_AA.csv", t3, 2, _accident_line("X9", extra=",extra")),
        ("accidents_20150703_AA.csv", t3, 1, header),
    ]
    return _feed(spark, rows)


def test_day_records_take_latest_delivery(feed):
    rows = feedmod.day_records(feed, "accidents").collect()
    assert sorted((r["Accident_Index"], r["IngestDay"]) for r in rows) == [("X9", "01"), ("Y1", "02"), ("Y1", "02")]


def test_validate_and_quarantine(feed):
    v = {(r["file_name"], r["delivered_at"].day): r for r in quality.validate_deliveries(feed).collect()}
    first = v[("accidents_20150701_AA.csv", 1)]
    assert (first["records"], first["blank_lines"], first["short_rows"], first["long_rows"]) == (3, 1, 1, 0)
    assert first["bad_number_rows"] == 0 and first["ok"] is False
    assert v[("accidents_20150701_AA.csv", 3)]["long_rows"] == 1
    assert v[("accidents_20150703_AA.csv", 3)]["records"] == 0 and v[("accidents_20150703_AA.csv", 3)]["ok"]
    q = quality.quarantined_records(feed).collect()
    assert sorted(r["reason"] for r in q) == ["long", "short"]
    clean = quality.clean_records(feed, "accidents").count()
    records = feed.where((F.col("line") != "") & (F.col("line_number") > 1)).count()
    assert clean + len(q) == records


def test_raw_line_count(feed):
    got = {(r["file_name"], r["delivered_at"].day): (r["lines"], r["records"]) for r in quality.raw_line_count(feed).collect()}
    assert got[("accidents_20150701_AA.csv", 1)] == (5, 3)
    assert got[("accidents_20150703_AA.csv", 3)] == (1, 0)


def test_refresh_sequence(spark):
    wh = Warehouse.fresh(spark)
    schema = T.StructType([T.StructField("v", T.IntegerType())] + with_ingest(T.StructType([])).fields)

    def rows(n, day):
        return spark.createDataFrame([(i, "2024", "01", day) for i in range(n)], schema)

    def days():
        return {r["IngestDay"]: r["n"] for r in wh.table("t").groupBy("IngestDay").agg(F.count("*").alias("n")).collect()}

    wh.replace_days(rows(3, "01"), "t", schema)
    assert days() == {"01": 3}
    wh.replace_days(rows(2, "02"), "t", schema)
    assert days() == {"01": 3, "02": 2}
    wh.replace_days(rows(4, "02"), "t", schema)
    assert days() == {"01": 3, "02": 4}
    failing = rows(4, "02").withColumn("v", F.raise_error(F.lit("made-up failure for the test")).cast("int"))
    with pytest.raises(Exception):
        wh.replace_days(failing, "t", schema)
    assert days() == {"01": 3, "02": 4}
    wh.drop_day("t", dt.date(2024, 1, 2))
    wh.drop_day("t", dt.date(2024, 1, 2))
    assert days() == {"01": 3}
    wh.overwrite(rows(5, "03").drop(*["IngestYear", "IngestMonth", "IngestDay"]), "t", dt.date(2024, 1, 3))
    assert days() == {"03": 5}
    assert wh.read_day("t", dt.date(2024, 2, 3)).count() == 0


def test_delta_refresh_drops_empty_day_and_reconciles(spark, feed):
    wh = Warehouse.fresh(spark)
    wh.replace_days(
        spark.createDataFrame([("OLD",) + (None,) * 31 + ("2015", "07", "03")], with_ingest(ACCIDENTS)),
        "accidents",
        with_ingest(ACCIDENTS),
    )
    stored = loads.delta_refresh(wh, feed, "accidents")
    assert sorted(r["Accident_Index"] for r in stored.collect()) == ["X9", "Y1", "Y1"]
    again = loads.delta_refresh(wh, feed, "accidents")
    assert sorted(r["Accident_Index"] for r in again.collect()) == ["X9", "Y1", "Y1"]
    rec = {(r["entity"], r["ingest_day"]): r for r in loads.reconcile(wh, feed, tolerance=0).collect()}
    day1 = rec[("accidents", dt.date(2015, 7, 1))]
    assert (day1["file_lines"], day1["file_rows"], day1["table_rows"], day1["ok"]) == (2, 1, 1, True)


def test_code_list_names():
    names = loads.code_list_table_names(["a.csv", "b_csv.csv", "C.CSV", "notes.txt"])
    assert names == {"C.CSV": "c", "a.csv": "a", "b_csv.csv": "b_csv"}
    with pytest.raises(loads.InvalidCodeListNames):
        loads.code_list_table_names(["x.csv", "X.CSV"])
    with pytest.raises(loads.InvalidCodeListNames):
        loads.code_list_table_names(["bad name.csv"])


def test_parameters_round_trip(spark):
    raw = spark.createDataFrame([(" k ", " v "), ("e", None), (None, "x")], "Field string, FieldValue string")
    clean = parameters.read_parameters(raw)
    assert sorted(tuple(r) for r in clean.collect()) == [("e", ""), ("k", "v")]
    wh = Warehouse.fresh(spark)
    parameters.write_parameters(wh, clean)
    back = parameters.write_parameters(wh, clean)
    assert sorted(tuple(r) for r in back.collect()) == [("e", ""), ("k", "v")]
