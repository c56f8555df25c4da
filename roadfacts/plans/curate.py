"""The curated fact: one decoded row per matched accident, vehicle and casualty.

Accidents join vehicles on the accident index, then casualties on the index and
the vehicle number. Five code lists are broadcast-joined to add labels, and time
features and casualty keys are derived with built-in expressions. Nothing is
deduplicated: repeated input rows, and codes listed twice, multiply fact rows;
the reports count distinct keys, which absorbs that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfacts.functions import columns as C
from roadfacts.operators import joins
from roadfacts.operators.lookups import CodeLists, decode_with

# Code-list files the curated fact decodes, by the label column they feed.
CURATED_LISTS = {
    "Local_Authority_District_Type": ("Local_Authority_District_Code", "Local_Authority_District_Code.csv"),
    "First_Road_Class_Type": ("First_Road_Class_Code", "First_Road_Class_Code.csv"),
    "Vehicle_Manoeuvre_Type": ("Vehicle_Manoeuvre_Code", "Vehicle_Manoeuvre_Code.csv"),
    "Age_Band_of_Driver_Type": ("Age_Band_of_Driver_Code", "Age_Band_of_Driver_Code.csv"),
    "Casualty_Severity_Type": ("Casualty_Severity_Code", "Casualty_Severity_Code.csv"),
}

CURATED_COLUMNS = [
    "Accident_Index",
    "Vehicle_Reference",
    "Casualty_Reference",
    "Local_Authority_District_Type",
    "Date_Of_Accident",
    "Time_Of_Accident",
    "Accident_Timestamp",
    "Day_of_Week",
    "First_Road_Class_Type",
    "Vehicle_Manoeuvre_Type",
    "Age_Band_of_Driver_Type",
    "Casualty_Severity_Type",
    "CasualtyID",
    "Year",
    "CasualtyID2014",
    "AccidentHour",
    "AccidentPeakTimeFlag",
]


def curated_fact(
    accidents: DataFrame,
    vehicles: DataFrame,
    casualties: DataFrame,
    code_lists: DataFrame | CodeLists,
    sep: str = ":",
    focus_year: str = "2014",
    partitions: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the curated fact (17 columns, see ``CURATED_COLUMNS``).

    ``sep`` separates the parts of ``CasualtyID`` (``""`` gives the
    separator-free key); ``CasualtyID2014`` keeps the key on rows of
    ``focus_year``. ``partitions`` optionally hash-partitions the three inputs
    on the accident index before joining. ``keep`` names accident columns that
    follow the others unchanged.
    """
    a = joins.copartition(
        accidents.select(
            "Accident_Index",
            "Local_Authority_District_Code",
            "Date_Of_Accident",
            "Day_of_Week_Code",
            "Time_Of_Accident",
            "First_Road_Class_Code",
            *keep,
        ),
        partitions,
    )
    v = joins.copartition(
        vehicles.select(
            "Accident_Index",
            "Vehicle_Reference_Code",
            "Vehicle_Manoeuvre_Code",
            "Age_Band_of_Driver_Code",
        ),
        partitions,
    )
    c = joins.copartition(
        casualties.select(
            "Accident_Index", "Vehicle_Reference", "Casualty_Reference", "Casualty_Severity_Code"
        ),
        partitions,
    )
    rows = joins.vehicle_casualties(joins.accident_vehicles(a, v), c)
    lists = code_lists if isinstance(code_lists, CodeLists) else CodeLists(code_lists)
    for label, (code, file_name) in CURATED_LISTS.items():
        rows = decode_with(rows, code, lists, file_name, label)

    key = C.casualty_key("Accident_Index", "Vehicle_Reference", "Casualty_Reference", sep)
    year = C.year_text("Date_Of_Accident")
    return rows.select(
        F.col("Accident_Index"),
        F.col("Vehicle_Reference_Code").cast("smallint").alias("Vehicle_Reference"),
        F.col("Casualty_Reference"),
        F.col("Local_Authority_District_Type"),
        F.col("Date_Of_Accident"),
        F.col("Time_Of_Accident"),
        C.event_timestamp("Date_Of_Accident", "Time_Of_Accident").alias("Accident_Timestamp"),
        F.col("Day_of_Week_Code").cast("smallint").alias("Day_of_Week"),
        F.col("First_Road_Class_Type"),
        F.col("Vehicle_Manoeuvre_Type"),
        F.col("Age_Band_of_Driver_Type"),
        F.col("Casualty_Severity_Type"),
        key.alias("CasualtyID"),
        year.alias("Year"),
        F.when(year == F.lit(focus_year), key).alias("CasualtyID2014"),
        C.hour_text("Time_Of_Accident").alias("AccidentHour"),
        C.peak_flag("Day_of_Week_Code", "Time_Of_Accident").cast("int").alias("AccidentPeakTimeFlag"),
        *keep,
    )


# Reference SQL (DuckDB) for the curated fact over the same tables.
CURATED_FACT_SQL = """
WITH lists AS (SELECT file_name, Type_Code, Type FROM code_lists WHERE Type_Code IS NOT NULL),
c AS (
  SELECT *, CASE WHEN regexp_matches(Vehicle_Reference, '^ *[-+]?[0-9]+ *$')
                 THEN TRY_CAST(trim(Vehicle_Reference) AS SMALLINT) END AS veh
  FROM casualties),
j AS (
  SELECT a.Accident_Index, v.Vehicle_Reference_Code, c.Vehicle_Reference AS cveh, c.Casualty_Reference,
         a.Local_Authority_District_Code, a.Date_Of_Accident, a.Time_Of_Accident, a.Day_of_Week_Code,
         a.First_Road_Class_Code, v.Vehicle_Manoeuvre_Code, v.Age_Band_of_Driver_Code, c.Casualty_Severity_Code
  FROM accidents a
  JOIN vehicles v ON a.Accident_Index = v.Accident_Index
  JOIN c ON c.Accident_Index = a.Accident_Index AND c.veh = v.Vehicle_Reference_Code),
k AS (
  SELECT j.*, j.Accident_Index || ':' || j.cveh || ':' || j.Casualty_Reference AS key,
         substring(Date_Of_Accident, 7, 4) AS yr,
         CASE WHEN regexp_matches(Date_Of_Accident, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
               AND regexp_matches(Time_Of_Accident, '^([01][0-9]|2[0-3]):[0-5][0-9]$')
              THEN TRY_CAST(substring(Date_Of_Accident, 7, 4) || '-' || substring(Date_Of_Accident, 4, 2) || '-'
                   || substring(Date_Of_Accident, 1, 2) || ' ' || Time_Of_Accident || ':00' AS TIMESTAMP) END AS ts
  FROM j)
SELECT k.Accident_Index, k.Vehicle_Reference_Code AS Vehicle_Reference, k.Casualty_Reference,
       d.Type AS Local_Authority_District_Type, k.Date_Of_Accident, k.Time_Of_Accident,
       k.ts AS Accident_Timestamp, k.Day_of_Week_Code AS Day_of_Week,
       r.Type AS First_Road_Class_Type, m.Type AS Vehicle_Manoeuvre_Type, b.Type AS Age_Band_of_Driver_Type,
       s.Type AS Casualty_Severity_Type, k.key AS CasualtyID, k.yr AS Year,
       CASE WHEN k.yr = '2014' THEN k.key END AS CasualtyID2014,
       substring(k.Time_Of_Accident, 1, 2) AS AccidentHour,
       CASE WHEN k.Day_of_Week_Code BETWEEN 2 AND 6
             AND (CASE WHEN regexp_matches(substring(k.Time_Of_Accident, 1, 2), '^ *[-+]?[0-9]+ *$')
                       THEN TRY_CAST(trim(substring(k.Time_Of_Accident, 1, 2)) AS INTEGER) END)
                 IN (7, 8, 9, 16, 17, 18) THEN 1 END AS AccidentPeakTimeFlag
FROM k
LEFT JOIN lists d ON d.file_name = 'Local_Authority_District_Code.csv' AND d.Type_Code = k.Local_Authority_District_Code
LEFT JOIN lists r ON r.file_name = 'First_Road_Class_Code.csv' AND r.Type_Code = k.First_Road_Class_Code
LEFT JOIN lists m ON m.file_name = 'Vehicle_Manoeuvre_Code.csv' AND m.Type_Code = k.Vehicle_Manoeuvre_Code
LEFT JOIN lists b ON b.file_name = 'Age_Band_of_Driver_Code.csv' AND b.Type_Code = k.Age_Band_of_Driver_Code
LEFT JOIN lists s ON s.file_name = 'Casualty_Severity_Code.csv' AND s.Type_Code = k.Casualty_Severity_Code
"""
