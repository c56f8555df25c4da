"""Reports on deliveries, lasting warehouses and extract files, on made-up rows and the smallest tables."""

from __future__ import annotations

import datetime as dt

import pytest

from roadfacts import jobs
from roadfacts.plans import deliveries, loads
from roadfacts.warehouse.tables import Warehouse

FIRST, SECOND = dt.datetime(2015, 7, 1, 6), dt.datetime(2015, 7, 2, 6)


def _feed(spark, deliveries_of_file):
    """Made-up casualty lines: index, vehicle, casualty and a class code."""
    rows = [
        (name, at, i + 1, line)
        for (name, at), lines in deliveries_of_file.items()
        for i, line in enumerate(["header", *lines])
    ]
    return spark.createDataFrame(rows, "file_name string, delivered_at timestamp, line_number int, line string")


def _line(key, code):
    return f"{key},1,1,{code}" + "," * 11


def test_superseded_deliveries(spark):
    a, b = "casualties_20150701_1.csv", "casualties_20150701_2.csv"
    feed = _feed(
        spark,
        {
            (a, FIRST): [_line("same", 1), _line("changed", 1), _line("gone", 1), _line("same", 1)],
            (a, SECOND): [_line("changed", 2), _line("same", 1), "", _line("new", 1), _line("newer", "")],
            (b, FIRST): [_line("x", 1)],
        },
    )
    got = {r["file_name"]: tuple(r)[1:] for r in deliveries.superseded(feed).collect()}
    assert got == {a: (1, 1, 2, 1), b: (0, 0, 0, 0)}


def test_decode_coverage_adds_up(spark, sf_small):
    rows = jobs.curated_fact_quality_summary(spark, sf_small).collect()
    assert sum(r["curated_rows"] for r in rows) == jobs.curate_delivered_facts(spark, sf_small).count()
    assert all(r["no_label_rows"] <= r["missing_label_rows"] <= r["curated_rows"] for r in rows)


def test_two_days_into_one_warehouse(spark, sf_small):
    a, v, c, feed = (jobs.table(spark, sf_small, n) for n in ("accidents", "vehicles", "casualties", "feed_lines"))
    wh = Warehouse.fresh(spark)
    loads.full_refresh(wh, {"accidents": a, "vehicles": v, "casualties": c}, dt.date(2015, 6, 30))
    every = loads.delivery_summary(feed)
    days = [dt.date(2015, 7, 10), dt.date(2015, 7, 11)]
    for day in (*days, days[0]):
        loads.refresh_day(Warehouse(spark, wh.database), feed, [d for d in every if d.day == day])
    got = {(r["entity"], r["ingest_day"]): r["rows"] for r in loads.stored_days(wh).collect()}
    assert got["accidents", dt.date(2015, 6, 30)] == a.count()
    for day in days:
        latest = loads.latest_of_files(d for d in every if d.day == day and d.entity == "accidents")
        assert got.get(("accidents", day), 0) == sum(d.records for d in latest)
