"""Headerless code lists, previews, co-partitioned joins, lateness and waiting casualties, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadfacts import jobs
from roadfacts.operators import joins, lookups, quality
from roadfacts.plans import loads
from roadfacts.sources.schemas import ACCIDENTS, VEHICLES
from roadfacts.streaming import waiting
from roadfacts.warehouse import sinks
from roadfacts.warehouse.tables import Warehouse

FEED = "file_name string, delivered_at timestamp, line_number int, line string"


def write_tables(spark, folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_headerless_list_labels_accidents(spark, tmp_path):
    """The latest delivery counts; a repeated line, one without a code and an empty one change nothing."""
    old, new = dt.datetime(2015, 6, 30), dt.datetime(2015, 7, 1)
    name = "codes/Junction_Detail_Code.csv"
    lines = ['3,"T, or staggered"', '3,"T, or staggered"', ",nothing", "", "6,Crossroads ", "x,text"]
    feed = [(name, old, 1, "3,outdated"), *[(name, new, i, line) for i, line in enumerate(lines, 1)], ("codes/other.csv", new, 1, "3,other")]
    rows = [("a", 3), ("a", 3), ("b", 6), ("c", 9), ("d", None)]
    accidents = spark.createDataFrame(rows, "Accident_Index string, Junction_Detail_Code short")
    folder = write_tables(spark, tmp_path, accidents=accidents, feed_lines=spark.createDataFrame(feed, FEED))
    found = Counter(tuple(r) for r in jobs.decode_headerless_code_list(spark, folder).collect())
    label = {3: "T, or staggered", 6: "Crossroads "}
    assert found == Counter((i, code, label.get(code)) for i, code in rows)


def test_headerless_list_with_two_labels_for_a_code_fails(spark, tmp_path):
    feed = [("codes/Junction_Detail_Code.csv", dt.datetime(2015, 7, 1), i, line) for i, line in enumerate(["1,a", "2,b", "1,c"], 1)]
    accidents = spark.createDataFrame([("a", 2)], "Accident_Index string, Junction_Detail_Code short")
    folder = write_tables(spark, tmp_path, accidents=accidents, feed_lines=spark.createDataFrame(feed, FEED))
    with pytest.raises(lookups.ConflictingLabels, match="labels: 1"):
        jobs.decode_headerless_code_list(spark, folder)


def test_preview_orders_ties_and_nulls(spark):
    rows = [("b", 2), ("a", None), ("b", 1), (None, 5), ("a", 3), ("a", None), ("B", 0)]
    table = spark.createDataFrame(rows, "Accident_Index string, n int")
    in_order = [(None, 5), ("B", 0), ("a", None), ("a", None), ("a", 3), ("b", 1), ("b", 2)]
    assert [tuple(r) for r in sinks.preview(table, 20).collect()] == in_order
    assert [tuple(r) for r in sinks.preview(table, 4).collect()] == in_order[:4]
    assert sinks.preview(table.limit(0), 20).count() == 0


def test_preview_of_a_stored_table(spark, sf_small):
    rows = jobs.table_preview(spark, sf_small).collect()
    every = sorted(r[0] for r in jobs.table(spark, sf_small, "accidents").select("Accident_Index").collect())
    assert [r["Accident_Index"] for r in rows] == every[:20]


def test_partitioning_by_index_changes_no_row(spark, sf_small):
    accidents, vehicles = (jobs.table(spark, sf_small, n) for n in ("accidents", "vehicles"))
    a, v = accidents.select("Accident_Index", "Speed_limit"), vehicles.select("Accident_Index", "Vehicle_Reference_Code")
    plain = Counter(map(tuple, joins.accident_vehicles(a, v).collect()))
    for partitions in (1, 7, 25):
        placed = joins.accident_vehicles(*(joins.copartition(t, partitions) for t in (a, v)))
        assert Counter(map(tuple, placed.collect())) == plain
    assert joins.copartition(a, 7).rdd.getNumPartitions() == 7


def accident_line(index, date="01/07/2015"):
    return ",".join(date if f.name == "Date_Of_Accident" else index if f.name == "Accident_Index" else "1" for f in ACCIDENTS.fields)


def test_vehicle_records_are_typed(spark, tmp_path):
    at = dt.datetime(2015, 7, 2, 3)
    full = ",".join(["v1", " 2", *["1"] * 20])
    lines = ["header", full, "", "v2,3", f"{full.replace(' 2', '2')},extra", "v3,40000,-1"]
    feed = [("vehicles_20150701_A.csv", at, i, line) for i, line in enumerate(lines, 1)] + [("accidents_20150701_A.csv", at, 2, "x")]
    rows = jobs.read_vehicle_records(spark, write_tables(spark, tmp_path, feed_lines=spark.createDataFrame(feed, FEED)))
    assert rows.columns[3:] == VEHICLES.fieldNames()
    got = {r["line_number"]: (r["Accident_Index"], r["Vehicle_Reference_Code"], r["Vehicle_Type_Code"]) for r in rows.collect()}
    assert got == {2: ("v1", None, 1), 4: ("v2", 3, None), 5: ("v1", 2, 1), 6: ("v3", None, -1)}


def casualty_line(index):
    return f"{index},1,1,1,1,30,6,3,0,0,0,0,0,9,1"


def expected_statuses(feed, known):
    first = {}
    for name, at, line, text in feed:
        index = text.split(",")[0]
        if name.startswith("accidents") and line > 1 and index:
            first[index] = min(at, first.get(index, at))
    out = {}
    for name, at, line, text in feed:
        if name.startswith("casualties") and line > 1 and text:
            index = text.split(",")[0]
            if index in known or first.get(index, dt.datetime.max) <= at:
                out[name, at, line] = ("known", 0)
            elif index in first:
                out[name, at, line] = ("late", int((first[index] - at).total_seconds()))
            else:
                out[name, at, line] = ("missing", None)
    return out


def shuffled_feed():
    """Five days of accidents and casualties over a few indexes, in any order."""
    rng, feed = random.Random(3), []
    for day in range(1, 6):
        at = dt.datetime(2015, 7, day, 3, 0, day)
        for entity, line in (("accidents", accident_line), ("casualties", casualty_line)):
            feed.append((f"{entity}_2015070{day}_A.csv", at, 1, "header"))
            feed += [(f"{entity}_2015070{day}_A.csv", at, i, line(f"x{rng.randrange(14)}" if rng.random() < 0.9 else "")) for i in range(2, 7)]
    rng.shuffle(feed)
    return feed


def statuses(wh):
    rows = wh.table(waiting.STATUS).collect()
    got = {(r["file_name"], r["delivered_at"], r["line_number"]): (r["status"], r["wait_seconds"]) for r in rows}
    assert len(got) == len(rows)
    return got


def test_casualties_wait_across_restarts(spark, tmp_path):
    feed, known = shuffled_feed(), {"x1", "x2"}
    extract = spark.createDataFrame([(i,) for i in known] * 2, "Accident_Index string")
    wh, source = Warehouse.fresh(spark), f"{tmp_path}/feed"
    for part in range(3):
        spark.createDataFrame(feed[part::3], FEED).repartition(2).write.mode("append").parquet(source)
        waiting.start_matching(spark, source, extract, wh, str(tmp_path), files_per_batch=1)
    got = statuses(wh)
    assert got == expected_statuses(feed, known)
    assert {s for s, _ in got.values()} == {"known", "late", "missing"}


def test_a_batch_that_runs_again_changes_nothing(spark):
    feed = shuffled_feed()
    wh = Warehouse.fresh(spark)
    handle = waiting.match_batch(wh, spark.createDataFrame([], "Accident_Index string"))
    for number, rows in ((0, feed[::2]), (1, feed[1::2]), (1, feed[1::2])):
        handle(spark.createDataFrame(rows, FEED), number)
    assert statuses(wh) == expected_statuses(feed, set())


def test_lateness_of_records(spark):
    """The first delivery of the file is replaced; delays are 1, 10, 11 and -1 days, and one record has no date."""
    name, at = "accidents_20150711_A.csv", dt.datetime(2015, 7, 12, 5)
    dates = ["11/07/2015", "02/07/2015", "01/07/2015", "13/07/2015", "31/02/2015"]
    feed = [(name, at, i, accident_line(f"x{i}", date)) for i, date in enumerate(dates, 2)]
    feed += [(name, at, 1, "header"), (name, at - dt.timedelta(1), 2, accident_line("x9", "01/01/2005"))]
    rows = quality.late_records(spark.createDataFrame(feed, FEED)).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2015, 7, 12), 5, 1, 2, 1, 1, 11)]


def test_only_the_wanted_files_are_read(spark, sf_small, monkeypatch):
    feed = jobs.table(spark, sf_small, "feed_lines")
    chosen = [d for d in loads.delivery_summary(feed, "accidents") if d.day == dt.date(2015, 7, 10)]
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = feed.where(loads._reaches(chosen))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters") :]
    assert chosen[0].file_name in pushed and "GreaterThanOrEqual(delivered_at" in pushed
    monkeypatch.setattr(loads, "NAMED_FILES", 0)
    wanted = feed.where(loads._reaches(chosen)).select("file_name").distinct()
    assert {d.file_name for d in chosen} <= {r[0] for r in wanted.collect()}
