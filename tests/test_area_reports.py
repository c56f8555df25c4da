"""Cluster sites, restated area figures and code-list files, on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from roadfacts import jobs
from roadfacts.plans import reports
from roadfacts.plans.cluster_sites import cluster_sites


def _expected_sites(rows, distance):
    """Flood fill over all pairs of locations."""
    places = {(int(x), int(y)) for _, x, y, _ in rows if x and y and x.strip().lstrip("-").isdigit()}
    found = set()
    while places:
        site, todo = set(), [places.pop()]
        while todo:
            x, y = todo.pop()
            site.add((x, y))
            near = {p for p in places if (p[0] - x) ** 2 + (p[1] - y) ** 2 <= distance**2}
            places -= near
            todo += near
        own = [r for r in rows if r[1] and r[2] and r[1].strip().lstrip("-").isdigit() and (int(r[1]), int(r[2])) in site]
        accidents, fatal = {r[0] for r in own}, {r[0] for r in own if (r[3] or "").strip() in ("1", "01")}
        if len(accidents) > 1:
            found.add((*min(site), len(site), len(accidents), len(fatal)))
    return found


@pytest.mark.parametrize("distance", [1, 2, 3, 7, 50])
def test_cluster_sites_equal_flood_fill(spark, distance):
    rng = random.Random(distance)
    width = 14 * distance
    rows = [
        (f"a{rng.randrange(150)}", f" {rng.randrange(-width, width)}", str(rng.randrange(-width, width)), rng.choice(["1", " 01", "3", "X", None]))
        for _ in range(260)
    ]
    rows += [*rows[:20], ("a1", None, "5", "1"), ("a2", "x", "5", "1"), ("a3", "5", "", "1")]
    columns = "Accident_Index string, Location_Easting_OSGR string, Location_Northing_OSGR string, Accident_Severity_Code string"
    got = [tuple(r) for r in cluster_sites(spark.createDataFrame(rows, columns), distance).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected_sites(rows, distance)


def test_restated_figures(spark):
    columns = "Accident_Index string, Local_Authority_District_Code short, Accident_Severity_Code string, Date_Of_Accident string"
    before = [("stays", 1, "3"), ("stays", 1, "3"), ("moves", 1, "1"), ("worse", 2, "3"), ("both", 1, "3"), ("both", 2, "3")]
    after = [("stays", 1, "3"), ("moves", 2, "1"), ("worse", 2, " 1"), ("both", 2, "3"), ("new", 9, "1")]
    lists = [(reports.DISTRICT_LIST, 1, "North "), (reports.DISTRICT_LIST, 2, "South"), (reports.ACCIDENT_SEVERITY_LIST, 1, "Fatal")]
    tables = [spark.createDataFrame([(*r, None) for r in rows], columns) for rows in (before, after)]
    found = reports.area_restatement(*tables, spark.createDataFrame(lists, "file_name string, Type_Code short, Type string"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "North ": (3, 1, 1, 0, 0, 0, 2),
        "South": (2, 3, 0, 2, 0, 1, 0),
        None: (0, 1, 0, 1, 1, 0, 0),
    }


def test_rows_without_an_index_are_no_accidents(spark):
    """One accident and a fatal row without an index, before and after; then two accidents at a site and such a row."""
    columns = "Accident_Index string, Local_Authority_District_Code short, Accident_Severity_Code string, Date_Of_Accident string"
    table = spark.createDataFrame([("a", 1, "3", None), (None, 1, "1", None), (None, 2, "1", None)], columns)
    lists = [(reports.DISTRICT_LIST, 1, "North"), (reports.DISTRICT_LIST, 2, "South"), (reports.ACCIDENT_SEVERITY_LIST, 1, "Fatal")]
    found = reports.area_restatement(table, table, spark.createDataFrame(lists, "file_name string, Type_Code short, Type string"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {"North": (1, 1, 0, 0, 0, 0, 0), "South": (0,) * 7}
    columns = "Accident_Index string, Location_Easting_OSGR string, Location_Northing_OSGR string, Accident_Severity_Code string"
    rows = [("a", "1", "1", "3"), ("b", "1", "1", "3"), (None, "1", "1", "1")]
    assert [tuple(r) for r in cluster_sites(spark.createDataFrame(rows, columns)).collect()] == [(1, 1, 1, 2, 0)]


def test_restated_figures_add_up(spark, sf_small):
    rows = jobs.area_figures_restatement(spark, sf_small)
    balance = F.expr("Accidents_Before + New_Accidents + Moved_In - Moved_Out - Accidents_After")
    assert rows.where(balance != 0).count() == 0 < rows.where("New_Accidents > 0").count()
    published = {r[0]: tuple(r)[1:3] for r in jobs.accidents_by_area(spark, sf_small).collect()}
    assert published == {r[0]: (r[1], r[3]) for r in rows.collect() if r[1]}
