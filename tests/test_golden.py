"""Hand-checked fixture: thirteen accidents covering peak boundaries, orphans,
unknown codes, repeated rows and keys that collide without a separator."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadfacts.plans import curate, reports
from roadfacts.sources.schemas import ACCIDENTS, CASUALTIES, VEHICLES

ACC = [
    ("A01", 1, "1", "16/06/2014", 2, "07:00", 1),
    ("A02", 1, "2", "17/06/2014", 3, "09:59", 3),
    ("A03", 1, "1", "04/01/2005", 3, "10:00", 3),
    ("A04", 2, "3", "07/01/2005", 6, "16:00", 3),
    ("A05", 2, "1", "14/06/2014", 7, "08:30", 1),
    ("A06", 3, "3", "29/02/2012", 4, "18:59", -1),
    ("A07", 99, "1", "01/01/2015", 5, "17:15", 1),
    ("A08", 4, "3", "15/06/2014", 1, "08:30", 3),
    ("A09", 4, "3", "18/06/2014", 4, None, 3),
    ("A10", 4, "3", "18/06/2014", 4, "19:00", 3),
    ("A11", 4, "3", "18/06/2014", 4, "06:59", 3),
    ("A12", 5, "3", "18/06/2014", 4, "08:00", 3),
    ("A13", 4, "3", "18/06/2014", 4, "8:30", 3),
]
VEH = [
    ("A01", 1, 18, 6), ("A01", 2, 9, 7), ("A02", 1, 18, 6), ("A02", 11, 9, -1), ("A03", 1, 18, 6),
    ("A04", 1, 18, 6), ("A05", 1, 18, 6), ("A06", 1, -1, 6), ("A07", 1, 18, 6), ("A08", 1, 18, 6),
    ("A09", 1, 18, 6), ("A10", 1, 18, 6), ("A11", 1, 18, 6), ("A13", 1, 18, 6),
]
CAS = [
    ("A01", "1", "1", 1), ("A01", "1", "2", 3), ("A02", "1", "11", 2), ("A02", "11", "1", 2),
    ("A03", "01", "1", 1), ("A04", "1", "1", 3), ("A04", "1", "1", 3), ("A05", "1", "1", 1),
    ("A05", "9", "2", 1), ("A06", "1", "1", 3), ("A07", "1", "1", 1), ("A08", "1", "1", 3),
    ("A09", "1", "1", 3), ("A10", "1", "1", 3), ("A11", "1", "1", 3), ("A13", "1", "1", 3),
    ("A99", "1", "1", 1),
]
LISTS = [
    ("Local_Authority_District_Code.csv", 1, "Northby"), ("Local_Authority_District_Code.csv", 2, "Southby"),
    ("Local_Authority_District_Code.csv", 3, "Southby"), ("Local_Authority_District_Code.csv", 4, "Eastby"),
    ("Local_Authority_District_Code.csv", 5, "Westby"),
    ("Accident_Severity_Code.csv", 1, "Fatal"), ("Accident_Severity_Code.csv", 2, "Serious"),
    ("Accident_Severity_Code.csv", 3, "Slight"),
    ("Casualty_Severity_Code.csv", 1, "Fatal"), ("Casualty_Severity_Code.csv", 2, "Serious"),
    ("Casualty_Severity_Code.csv", 3, "Slight"),
    ("First_Road_Class_Code.csv", 1, "Motorway"), ("First_Road_Class_Code.csv", 3, "A"),
    ("Vehicle_Manoeuvre_Code.csv", 9, "Turning"), ("Vehicle_Manoeuvre_Code.csv", 18, "Going ahead"),
    ("Age_Band_of_Driver_Code.csv", 6, "26 - 35"), ("Age_Band_of_Driver_Code.csv", 7, "36 - 45"),
]
ACC_COLS = ["Accident_Index", "Local_Authority_District_Code", "Accident_Severity_Code", "Date_Of_Accident",
            "Day_of_Week_Code", "Time_Of_Accident", "First_Road_Class_Code"]


def _full(spark, rows, cols, schema):
    """Place the given columns at their schema positions and leave the rest NULL."""
    part = spark.createDataFrame(rows, schema=",".join(f"{c} {schema[c].dataType.simpleString()}" for c in cols))
    return part.select(*[F.col(f.name) if f.name in cols else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schema.fields])


@pytest.fixture(scope="module")
def golden(spark):
    a = _full(spark, ACC, ACC_COLS, ACCIDENTS)
    v = _full(spark, VEH, ["Accident_Index", "Vehicle_Reference_Code", "Vehicle_Manoeuvre_Code",
                           "Age_Band_of_Driver_Code"], VEHICLES)
    c = _full(spark, CAS, ["Accident_Index", "Vehicle_Reference", "Casualty_Reference", "Casualty_Severity_Code"],
              CASUALTIES)
    lists = spark.createDataFrame(LISTS, "file_name string, Type_Code smallint, Type string")
    return a, v, c, lists


def _by(rows, key):
    return {r[key]: r.asDict() for r in rows}


def test_curated_fact(golden):
    a, v, c, lists = golden
    rows = curate.curated_fact(a, v, c, lists).collect()
    assert len(rows) == 15
    peak = sorted(r["Accident_Index"] for r in rows if r["AccidentPeakTimeFlag"] == 1)
    assert peak == ["A01", "A01", "A02", "A02", "A04", "A04", "A06", "A07"]
    assert all(r["AccidentPeakTimeFlag"] in (1, None) for r in rows)
    no_ts = sorted({r["Accident_Index"] for r in rows if r["Accident_Timestamp"] is None})
    assert no_ts == ["A09", "A13"]
    a01 = [r for r in rows if r["Accident_Index"] == "A01"][0]
    assert str(a01["Accident_Timestamp"]) == "2014-06-16 07:00:00"
    assert sum(r["CasualtyID2014"] is not None for r in rows) == 10
    assert [f.name for f in curate.curated_fact(a, v, c, lists).schema.fields] == curate.CURATED_COLUMNS


def test_accidents_by_area(golden):
    a, _, _, lists = golden
    rows = reports.accidents_by_area(a, lists).collect()
    assert [r["LocalAuthority"] for r in rows] == ["Northby", "Southby", None, "Eastby", "Westby"]
    got = _by(rows, "LocalAuthority")
    assert (got["Northby"]["Accidents"], got["Northby"]["Fatal_Accidents"]) == (3, 2)
    assert (got["Northby"]["Accidents_2005"], got["Northby"]["Accidents_2014"]) == (1, 2)
    assert (got["Northby"]["Fatal_Accidents_2005"], got["Northby"]["Fatal_Accidents_2014"]) == (1, 1)
    assert (got["Southby"]["Accidents_2012"], got["Southby"]["Fatal_Accidents_2014"]) == (1, 1)
    assert got[None]["Accidents"] == 1 and got[None]["Fatal_Accidents"] == 1 and got[None]["Accidents_2014"] == 0
    assert got["Eastby"]["Accidents"] == 5 and got["Eastby"]["Accidents_2014"] == 5
    assert all(v is not None for r in rows for k, v in r.asDict().items() if k != "LocalAuthority")


@pytest.mark.parametrize("sep,serious,a_total", [(":", 2, 3), ("", 1, 2)])
def test_peak_reports(golden, sep, serious, a_total):
    a, v, c, lists = golden
    fact = curate.curated_fact(a, v, c, lists, sep=sep)
    sev = _by(reports.peak_casualties_by_severity(fact).collect(), "Casualty_Severity_Type")
    assert sev["Fatal"]["Casualty_Total"] == 2 and sev["Fatal"]["Casualty_2014"] == 1
    assert sev["Serious"]["Casualty_Total"] == serious and sev["Serious"]["Casualty_2014"] == serious
    assert sev["Slight"]["Casualty_Total"] == 3
    assert (sev["Slight"]["Casualty_2005"], sev["Slight"]["Casualty_2012"], sev["Slight"]["Casualty_2014"]) == (1, 1, 1)
    road = _by(reports.peak_casualties_by_road_class(fact).collect(), "First_Road_Class_Type")
    assert road["A"]["Casualty_Total"] == a_total and road["A"]["Casualty_2005"] == 1
    assert road["Motorway"]["Casualty_Total"] == 3 and road["Motorway"]["Casualty_2014"] == 2
    assert road[None]["Casualty_Total"] == 1 and road[None]["Casualty_2012"] == 1


def test_fatalities_by_area(golden):
    a, _, c, lists = golden
    got = _by(reports.fatalities_by_area(a, c, lists).collect(), "Type")
    assert set(got) == {"Eastby", "Northby", "Southby", None}
    assert (got["Eastby"]["TotalFatalities"], got["Eastby"]["Fatalities2014"]) == (0, 0)
    assert (got["Northby"]["TotalFatalities"], got["Northby"]["Fatalities2014"]) == (2, 1)
    assert (got["Southby"]["TotalFatalities"], got["Southby"]["Fatalities2014"]) == (2, 2)
    assert (got[None]["TotalFatalities"], got[None]["Fatalities2014"]) == (1, 0)


def test_repeated_rows_change_no_report(golden):
    a, v, c, lists = golden
    base = reports.accidents_by_area(a, lists).collect()
    doubled = reports.accidents_by_area(a.unionByName(a), lists.unionByName(lists)).collect()
    assert base == doubled
    f1 = Counter(reports.fatalities_by_area(a, c, lists).collect())
    f2 = Counter(reports.fatalities_by_area(a, c.unionByName(c), lists).collect())
    assert f1 == f2


def test_fatal_label_is_trimmed(spark, golden):
    a, _, c, lists = golden
    padded = lists.withColumn(
        "Type", F.when((F.col("file_name") == "Casualty_Severity_Code.csv") & (F.col("Type") == "Fatal"),
                       F.lit("Fatal ")).otherwise(F.col("Type"))
    )
    assert Counter(reports.fatalities_by_area(a, c, padded).collect()) == Counter(
        reports.fatalities_by_area(a, c, lists).collect()
    )


def test_report_written_as_one_sorted_csv(spark, golden, tmp_path):
    import csv
    import glob

    from roadfacts.warehouse import sinks

    a, _, _, lists = golden
    path = str(tmp_path / "accidents_by_area")
    report = reports.accidents_by_area(a, lists)
    sinks.write_single_csv(report, path, sinks.accidents_by_area_order())
    sinks.write_single_csv(report, path, sinks.accidents_by_area_order())
    files = glob.glob(f"{path}/part-*.csv")
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == report.columns
    assert [r[0] for r in lines[1:]] == ["Northby", "Southby", "", "Eastby", "Westby"]
    back = sinks.read_report_lines(spark, path, ["LocalAuthority STRING", "Accidents BIGINT"]).collect()
    assert [(r["line_number"], r["LocalAuthority"]) for r in back][:3] == [(2, "Northby"), (3, "Southby"), (4, None)]
