"""Distinct-count reports over accidents, casualties and the curated fact.

Every report groups by a label or code and counts distinct keys under
conditions through :func:`roadfacts.operators.measures.distinct_counts`, so a
district holding a tenth of all accidents is reduced map-side and never lands
whole in one task. Labels come from broadcast code lists. Counts are BIGINT and
0, never NULL, when nothing qualifies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadfacts.functions import columns as C
from roadfacts.operators import joins
from roadfacts.operators.lookups import CodeLists, decode_with
from roadfacts.operators.measures import REPORT_YEARS, distinct_counts, rename_groups, year_measures

DISTRICT_LIST = "Local_Authority_District_Code.csv"
ACCIDENT_SEVERITY_LIST = "Accident_Severity_Code.csv"
CASUALTY_SEVERITY_LIST = "Casualty_Severity_Code.csv"
# The label that marks a fatal severity, compared after trimming, case-sensitive.
FATAL_LABEL = "Fatal"


def _checked(code_lists: DataFrame | CodeLists) -> CodeLists:
    return code_lists if isinstance(code_lists, CodeLists) else CodeLists(code_lists)


def _labelled_accidents(accidents: DataFrame, code_lists: DataFrame | CodeLists) -> DataFrame:
    lists = _checked(code_lists)
    a = accidents.select("Accident_Index", "Local_Authority_District_Code", "Accident_Severity_Code", "Date_Of_Accident")
    a = decode_with(a, "Local_Authority_District_Code", lists, DISTRICT_LIST, "LocalAuthority")
    return decode_with(a, "Accident_Severity_Code", lists, ACCIDENT_SEVERITY_LIST, "__severity", text_code=True)


def accidents_by_area(
    accidents: DataFrame,
    code_lists: DataFrame,
    years: Iterable[str] = REPORT_YEARS,
    fatal_label: str = FATAL_LABEL,
) -> DataFrame:
    """Per district label: all and fatal accidents, in total and per report year.

    Sorted by fatal accidents descending, then label ascending with NULL last.
    """
    years = list(years)
    rows = _labelled_accidents(accidents, code_lists)
    fatal = C.label_is("__severity", fatal_label)
    measures = {"Accidents": None, "Fatal_Accidents": fatal}
    measures.update(year_measures("Date_Of_Accident", years, "Accidents_"))
    measures.update(year_measures("Date_Of_Accident", years, "Fatal_Accidents_", fatal))
    out = rename_groups(distinct_counts(rows, ["LocalAuthority"], "Accident_Index", measures), ["LocalAuthority"])
    return out.select("LocalAuthority", *measures).orderBy(
        F.desc("Fatal_Accidents"), F.asc_nulls_last("LocalAuthority")
    )


def approx_accidents_by_area(
    accidents: DataFrame, code_lists: DataFrame, rsd: float = 0.01, fatal_label: str = FATAL_LABEL
) -> DataFrame:
    """Approximate all and fatal accidents per district label in one pass.

    HyperLogLog++ sketches (``approx_count_distinct``) replace the exact
    per-key step, so there is one shuffle of small sketches per group instead
    of a shuffle keyed by accident. ``rsd`` is the relative standard deviation.
    """
    rows = _labelled_accidents(accidents, code_lists)
    fatal = C.label_is("__severity", fatal_label)
    return rows.groupBy("LocalAuthority").agg(
        F.approx_count_distinct("Accident_Index", rsd).alias("Accidents"),
        F.approx_count_distinct(F.when(fatal, F.col("Accident_Index")), rsd).alias("Fatal_Accidents"),
    )


def accidents_by_area_and_year(
    accidents: DataFrame, code_lists: DataFrame, fatal_label: str = FATAL_LABEL
) -> DataFrame:
    """Per district label and year text: all and fatal accidents, every year present."""
    rows = _labelled_accidents(accidents, code_lists).withColumn("year", C.year_text("Date_Of_Accident"))
    out = distinct_counts(
        rows,
        ["LocalAuthority", "year"],
        "Accident_Index",
        {"accidents": None, "fatal_accidents": C.label_is("__severity", fatal_label)},
    )
    return rename_groups(out, ["LocalAuthority", "year"])


def _fatal_casualty_rows(
    accidents: DataFrame, casualties: DataFrame, code_lists: DataFrame, sep: str, extra: list[str]
) -> DataFrame:
    a = accidents.select("Accident_Index", "Date_Of_Accident", *extra)
    c = casualties.select("Accident_Index", "Vehicle_Reference", "Casualty_Reference", "Casualty_Severity_Code")
    rows = joins.accident_casualties(a, c)
    rows = decode_with(rows, "Casualty_Severity_Code", _checked(code_lists), CASUALTY_SEVERITY_LIST, "__severity")
    return rows.withColumn(
        "__key", C.casualty_key("Accident_Index", "Vehicle_Reference", "Casualty_Reference", sep)
    )


def fatalities_by_area(
    accidents: DataFrame,
    casualties: DataFrame,
    code_lists: DataFrame,
    sep: str = ":",
    focus_year: str = "2014",
    fatal_label: str = FATAL_LABEL,
) -> DataFrame:
    """Per district label: people killed in all years and in the focus year.

    Casualties join accidents directly, so casualties whose vehicle has no row
    still count. A district with casualties but no deaths shows 0.
    """
    code_lists = _checked(code_lists)
    rows = _fatal_casualty_rows(accidents, casualties, code_lists, sep, ["Local_Authority_District_Code"])
    rows = decode_with(rows, "Local_Authority_District_Code", code_lists, DISTRICT_LIST, "Type")
    fatal = C.label_is("__severity", fatal_label)
    out = distinct_counts(
        rows,
        ["Type"],
        "__key",
        {
            "TotalFatalities": fatal,
            "Fatalities2014": fatal & (C.year_text("Date_Of_Accident") == F.lit(focus_year)),
        },
    )
    return rename_groups(out, ["Type"])


def approx_fatalities_by_area(
    accidents: DataFrame,
    casualties: DataFrame,
    code_lists: DataFrame,
    sep: str = ":",
    focus_year: str = "2014",
    rsd: float = 0.01,
    fatal_label: str = FATAL_LABEL,
) -> DataFrame:
    """Approximate people killed per district label, overall and in the focus year."""
    code_lists = _checked(code_lists)
    rows = _fatal_casualty_rows(accidents, casualties, code_lists, sep, ["Local_Authority_District_Code"])
    rows = decode_with(rows, "Local_Authority_District_Code", code_lists, DISTRICT_LIST, "Type")
    fatal = C.label_is("__severity", fatal_label)
    focus = fatal & (C.year_text("Date_Of_Accident") == F.lit(focus_year))
    return rows.groupBy("Type").agg(
        F.approx_count_distinct(F.when(fatal, F.col("__key")), rsd).alias("TotalFatalities"),
        F.approx_count_distinct(F.when(focus, F.col("__key")), rsd).alias("Fatalities2014"),
    )


def fatalities_by_police_force(
    accidents: DataFrame,
    casualties: DataFrame,
    code_lists: DataFrame,
    sep: str = ":",
    fatal_label: str = FATAL_LABEL,
) -> DataFrame:
    """Per police force code and year text: people killed and all casualties."""
    rows = _fatal_casualty_rows(accidents, casualties, code_lists, sep, ["Police_Force_Code"])
    rows = rows.withColumn("year", C.year_text("Date_Of_Accident"))
    out = distinct_counts(
        rows,
        ["Police_Force_Code", "year"],
        "__key",
        {"fatalities": C.label_is("__severity", fatal_label), "casualties": None},
    )
    return rename_groups(out, ["Police_Force_Code", "year"])


def peak_casualties_by(
    curated: DataFrame, group: str, years: Iterable[str] = REPORT_YEARS
) -> DataFrame:
    """Per ``group`` value of the curated fact: distinct peak-time casualties.

    Only rows flagged peak count; the total covers all years, the year columns
    the report years. The peak filter is pushed down to the stored table scan.
    """
    peak = curated.where(F.col("AccidentPeakTimeFlag") == 1)
    measures = {"Casualty_Total": None}
    measures.update({f"Casualty_{y}": F.col("Year") == F.lit(y) for y in years})
    out = rename_groups(distinct_counts(peak, [group], "CasualtyID", measures), [group])
    return out.select(group, *measures)


def peak_casualties_by_severity(curated: DataFrame) -> DataFrame:
    return peak_casualties_by(curated, "Casualty_Severity_Type")


def peak_casualties_by_road_class(curated: DataFrame) -> DataFrame:
    return peak_casualties_by(curated, "First_Road_Class_Type")


def casualties_by_hour_and_weekday(curated: DataFrame) -> DataFrame:
    """Distinct casualties and peak-time casualties per weekday code and hour text."""
    out = distinct_counts(
        curated,
        ["Day_of_Week", "AccidentHour"],
        "CasualtyID",
        {"casualties": None, "peak_casualties": F.col("AccidentPeakTimeFlag") == 1},
    )
    return rename_groups(out, ["Day_of_Week", "AccidentHour"])


def peak_share_by_area(curated: DataFrame) -> DataFrame:
    """Per district label: casualties, peak-time casualties and the peak share."""
    out = rename_groups(
        distinct_counts(
            curated,
            ["Local_Authority_District_Type"],
            "CasualtyID",
            {"casualties": None, "peak_casualties": F.col("AccidentPeakTimeFlag") == 1},
        ),
        ["Local_Authority_District_Type"],
    )
    return out.withColumn(
        "peak_share",
        F.when(F.col("casualties") > 0, F.col("peak_casualties") / F.col("casualties")),
    )


def casualty_severity_by_driver_age_band(curated: DataFrame) -> DataFrame:
    """Distinct casualties per driver age-band label and casualty severity label."""
    groups = ["Age_Band_of_Driver_Type", "Casualty_Severity_Type"]
    return rename_groups(distinct_counts(curated, groups, "CasualtyID", {"casualties": None}), groups)


def manoeuvre_fatality_rate(curated: DataFrame, fatal_label: str = FATAL_LABEL) -> DataFrame:
    """Per vehicle manoeuvre label: casualties, killed casualties and their ratio."""
    out = rename_groups(
        distinct_counts(
            curated,
            ["Vehicle_Manoeuvre_Type"],
            "CasualtyID",
            {"casualties": None, "fatal": C.label_is("Casualty_Severity_Type", fatal_label)},
        ),
        ["Vehicle_Manoeuvre_Type"],
    )
    return out.withColumn(
        "fatal_rate", F.when(F.col("casualties") > 0, F.col("fatal") / F.col("casualties"))
    )


def area_restatement(extract: DataFrame, merged: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Per district label: accidents before and after deliveries were merged in, and what moved.

    An accident that ``extract`` holds moves when its label changes; one that it
    doesn't hold is new. After equals before, plus new and moved in, less moved out.
    """
    lists = _checked(code_lists)
    before = _labelled_accidents(extract, lists).withColumn("merged", F.lit(False))
    rows = before.unionByName(_labelled_accidents(merged, lists).withColumn("merged", F.lit(True)))
    fatal, is_merged = C.label_is("__severity", FATAL_LABEL), F.col("merged")
    held = rows.groupBy("LocalAuthority", "Accident_Index").agg(
        F.bool_or(~is_merged).alias("before"),
        F.bool_or(is_merged).alias("after"),
        F.bool_or(~is_merged & fatal).alias("fatal_before"),
        F.bool_or(is_merged & fatal).alias("fatal_after"),
    )
    # An accident has a row per label here, so these windows stay small.
    held = held.withColumn("known", F.max("before").over(Window.partitionBy("Accident_Index")))
    measures = {
        "Accidents_Before": "before",
        "Accidents_After": "after",
        "Fatal_Before": "fatal_before",
        "Fatal_After": "fatal_after",
        "New_Accidents": "after and not known",
        "Moved_In": "after and known and not before",
        "Moved_Out": "before and not after",
    }
    # A row without an index keeps its label in the report, but is no accident.
    known = F.col("Accident_Index").isNotNull()
    return held.groupBy("LocalAuthority").agg(*[F.count_if(known & F.expr(c)).alias(name) for name, c in measures.items()])


def rolling_year_casualties(
    accidents: DataFrame,
    casualties: DataFrame,
    code_lists: DataFrame,
    first: dt.date = dt.date(2005, 12, 1),
    last: dt.date = dt.date(2014, 12, 1),
    sep: str = ":",
) -> DataFrame:
    """Per district label and month: people killed or seriously injured in the twelve months up to it.

    ``Previous_12_Months`` is the count of the twelve months before those, NULL
    in the first year. A casualty raises the count in its month and lowers it
    twelve months later, or when it is dated again if that comes first; a count
    is the sum of such changes, of which a label has one per month at most.
    """
    rows = joins.accident_casualties(
        accidents.select("Accident_Index", "Date_Of_Accident", "Local_Authority_District_Code"),
        casualties.select("Accident_Index", "Vehicle_Reference", "Casualty_Reference", "Casualty_Severity_Code"),
    )
    rows = decode_with(rows, "Local_Authority_District_Code", _checked(code_lists), DISTRICT_LIST, "Type")
    start, end = (12 * d.year + d.month - 1 for d in (first, last))
    date, key = C.parsed_date("Date_Of_Accident"), C.casualty_key("Accident_Index", "Vehicle_Reference", "Casualty_Reference", sep)
    counted = F.col("Casualty_Severity_Code").isin(1, 2) & date.isNotNull() & key.isNotNull()
    # All other casualties of a label become one row, which keeps the label.
    dated = rows.select(
        "Type", F.when(counted, key).alias("key"), F.when(counted, 12 * F.year(date) + F.month(date) - 1).alias("month")
    ).distinct()
    again = F.lead("month").over(Window.partitionBy("Type", "key").orderBy("month"))
    changes = (
        dated.withColumn("until", F.least(F.col("month") + 12, again))
        .select("Type", F.explode(F.expr("array(struct(month as at, 1L as n), struct(until as at, -1L as n))")).alias("change"))
        .groupBy("Type", F.greatest("change.at", F.lit(start)).alias("at"))
        .agg(F.sum("change.n").alias("n"))
        .groupBy("Type")
        .agg(F.collect_list(F.when(F.col("at") <= end, F.struct("at", "n"))).alias("changes"))
    )

    def count(month: Column) -> Column:
        so_far = F.filter("changes", lambda c: c["at"] <= month)
        return F.aggregate(so_far, F.lit(0).cast("long"), lambda total, c: total + c["n"])

    number = F.col("number")
    return changes.select("Type", "changes", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("number")).select(
        "Type",
        F.make_date(F.floor(number / 12).cast("int"), number % 12 + 1, F.lit(1)).alias("month"),
        count(number).alias("Casualties_12_Months"),
        F.when(number >= start + 12, count(number - 12)).alias("Previous_12_Months"),
    )


def distinct_count_by_group(accidents: DataFrame, group: str = "Police_Force_Code") -> DataFrame:
    """Distinct accident indexes and rows per group value, NULL as its own group.

    One aggregation per (group, index) carries the row count along, so both
    measures come from the same two partially aggregated stages.
    """
    per_key = accidents.groupBy(group, "Accident_Index").agg(F.count(F.lit(1)).alias("__n"))
    return per_key.groupBy(group).agg(
        F.count("Accident_Index").alias("accidents"), F.sum("__n").cast("bigint").alias("rows")
    )


def conditional_distinct_count(accidents: DataFrame, casualties: DataFrame) -> DataFrame:
    """Per police force: accidents, and accidents with a casualty coded fatal (1).

    Casualties are first reduced to the set of indexes with a fatal casualty
    (an aggregate, so a hot index collapses map-side), then left-joined, which
    keeps every accident row exactly once.
    """
    fatal_idx = (
        casualties.where(F.col("Casualty_Severity_Code") == 1)
        .select("Accident_Index")
        .distinct()
        .withColumn("__fatal", F.lit(True))
    )
    rows = accidents.select("Accident_Index", "Police_Force_Code").join(fatal_idx, "Accident_Index", "left")
    out = distinct_counts(
        rows, ["Police_Force_Code"], "Accident_Index", {"accidents": None, "fatal_accidents": F.col("__fatal")}
    )
    return rename_groups(out, ["Police_Force_Code"])


def year_pivot(
    accidents: DataFrame, group: str = "First_Road_Class_Code", years: Iterable[str] = REPORT_YEARS
) -> DataFrame:
    """Per group code: distinct accidents in total and per report year as columns."""
    measures = {"total": None}
    measures.update(year_measures("Date_Of_Accident", years, "y"))
    out = rename_groups(distinct_counts(accidents, [group], "Accident_Index", measures), [group])
    return out.select(group, *measures)


def year_fatal_pivot(
    accidents: DataFrame, group: str = "Urban_or_Rural_Area_Code", years: Iterable[str] = REPORT_YEARS
) -> DataFrame:
    """Per group code: distinct fatal accidents (severity code 1) in total and per year."""
    fatal = C.code_number("Accident_Severity_Code") == 1
    measures = {"fatal_total": fatal}
    measures.update(year_measures("Date_Of_Accident", years, "fatal_", fatal))
    out = rename_groups(distinct_counts(accidents, [group], "Accident_Index", measures), [group])
    return out.select(group, *measures)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports, over tables registered by name.

_LOOSE_INT = "CASE WHEN regexp_matches({c}, '^ *[-+]?[0-9]+ *$') THEN TRY_CAST(trim({c}) AS INTEGER) END"


def _years_sql(expr: str, prefix: str, cond: str = "") -> str:
    extra = f" AND {cond}" if cond else ""
    return ", ".join(
        f"count(DISTINCT {expr}) FILTER (WHERE yr = '{y}'{extra}) AS {prefix}{y}" for y in REPORT_YEARS
    )


_LABELLED_ACCIDENTS_SQL = f"""
WITH d AS (SELECT Type_Code, Type FROM code_lists WHERE file_name = 'Local_Authority_District_Code.csv'),
s AS (SELECT Type_Code, Type FROM code_lists WHERE file_name = 'Accident_Severity_Code.csv'),
j AS (
  SELECT a.Accident_Index AS k, d.Type AS LocalAuthority, substring(a.Date_Of_Accident, 7, 4) AS yr,
         coalesce(trim(s.Type) = 'Fatal', false) AS fatal
  FROM accidents a
  LEFT JOIN d ON a.Local_Authority_District_Code = d.Type_Code
  LEFT JOIN s ON ({_LOOSE_INT.format(c='a.Accident_Severity_Code')}) = s.Type_Code)
"""

ACCIDENTS_BY_AREA_SQL = (
    _LABELLED_ACCIDENTS_SQL
    + "SELECT LocalAuthority, count(DISTINCT k) AS Accidents, count(DISTINCT k) FILTER (WHERE fatal) AS Fatal_Accidents, "
    + _years_sql("k", "Accidents_")
    + ", "
    + _years_sql("k", "Fatal_Accidents_", "fatal")
    + " FROM j GROUP BY LocalAuthority ORDER BY Fatal_Accidents DESC, LocalAuthority ASC NULLS LAST"
)

ACCIDENTS_BY_AREA_AND_YEAR_SQL = (
    _LABELLED_ACCIDENTS_SQL
    + "SELECT LocalAuthority, yr AS year, count(DISTINCT k) AS accidents, "
    "count(DISTINCT k) FILTER (WHERE fatal) AS fatal_accidents FROM j GROUP BY LocalAuthority, yr"
)

_FATAL_CASUALTIES_SQL = """
WITH s AS (SELECT Type_Code, Type FROM code_lists WHERE file_name = 'Casualty_Severity_Code.csv'),
d AS (SELECT Type_Code, Type FROM code_lists WHERE file_name = 'Local_Authority_District_Code.csv'),
j AS (
  SELECT a.Police_Force_Code, a.Local_Authority_District_Code, substring(a.Date_Of_Accident, 7, 4) AS yr,
         a.Accident_Index || ':' || c.Vehicle_Reference || ':' || c.Casualty_Reference AS k,
         coalesce(trim(s.Type) = 'Fatal', false) AS fatal
  FROM accidents a JOIN casualties c ON a.Accident_Index = c.Accident_Index
  LEFT JOIN s ON c.Casualty_Severity_Code = s.Type_Code)
"""

FATALITIES_BY_AREA_SQL = (
    _FATAL_CASUALTIES_SQL
    + """SELECT d.Type AS Type, count(DISTINCT k) FILTER (WHERE fatal) AS TotalFatalities,
       count(DISTINCT k) FILTER (WHERE fatal AND yr = '2014') AS Fatalities2014
FROM j LEFT JOIN d ON j.Local_Authority_District_Code = d.Type_Code GROUP BY d.Type"""
)

FATALITIES_BY_POLICE_FORCE_SQL = (
    _FATAL_CASUALTIES_SQL
    + """SELECT Police_Force_Code, yr AS year, count(DISTINCT k) FILTER (WHERE fatal) AS fatalities,
       count(DISTINCT k) AS casualties FROM j GROUP BY Police_Force_Code, yr"""
)


def peak_casualties_sql(curated_sql: str, group: str) -> str:
    """Reference SQL for a peak-casualty report over the curated-fact SQL."""
    years = ", ".join(
        f"count(DISTINCT CasualtyID) FILTER (WHERE Year = '{y}') AS Casualty_{y}" for y in REPORT_YEARS
    )
    return (
        f"WITH f AS ({curated_sql}) SELECT {group}, count(DISTINCT CasualtyID) AS Casualty_Total, {years} "
        f"FROM f WHERE AccidentPeakTimeFlag = 1 GROUP BY {group}"
    )


def curated_profile_sql(curated_sql: str, name: str) -> str:
    """Reference SQL for the curated-fact profiles, by report name."""
    bodies = {
        "casualties_by_hour_and_weekday": """SELECT Day_of_Week, AccidentHour, count(DISTINCT CasualtyID) AS casualties,
            count(DISTINCT CasualtyID) FILTER (WHERE AccidentPeakTimeFlag = 1) AS peak_casualties
            FROM f GROUP BY Day_of_Week, AccidentHour""",
        "peak_share_by_area": """SELECT Local_Authority_District_Type, count(DISTINCT CasualtyID) AS casualties,
            count(DISTINCT CasualtyID) FILTER (WHERE AccidentPeakTimeFlag = 1) AS peak_casualties,
            CASE WHEN count(DISTINCT CasualtyID) > 0 THEN
              (count(DISTINCT CasualtyID) FILTER (WHERE AccidentPeakTimeFlag = 1))::DOUBLE / count(DISTINCT CasualtyID) END
              AS peak_share
            FROM f GROUP BY Local_Authority_District_Type""",
        "casualty_severity_by_driver_age_band": """SELECT Age_Band_of_Driver_Type, Casualty_Severity_Type,
            count(DISTINCT CasualtyID) AS casualties FROM f GROUP BY Age_Band_of_Driver_Type, Casualty_Severity_Type""",
        "manoeuvre_fatality_rate": """SELECT Vehicle_Manoeuvre_Type, count(DISTINCT CasualtyID) AS casualties,
            count(DISTINCT CasualtyID) FILTER (WHERE trim(Casualty_Severity_Type) = 'Fatal') AS fatal,
            CASE WHEN count(DISTINCT CasualtyID) > 0 THEN
              (count(DISTINCT CasualtyID) FILTER (WHERE trim(Casualty_Severity_Type) = 'Fatal'))::DOUBLE
              / count(DISTINCT CasualtyID) END AS fatal_rate
            FROM f GROUP BY Vehicle_Manoeuvre_Type""",
    }
    return f"WITH f AS ({curated_sql}) {bodies[name]}"


DISTINCT_COUNT_BY_GROUP_SQL = """
SELECT Police_Force_Code, count(DISTINCT Accident_Index) AS accidents, count(*) AS rows
FROM accidents GROUP BY Police_Force_Code
"""

CONDITIONAL_DISTINCT_COUNT_SQL = """
SELECT a.Police_Force_Code, count(DISTINCT a.Accident_Index) AS accidents,
       count(DISTINCT a.Accident_Index) FILTER (WHERE c.Casualty_Severity_Code = 1) AS fatal_accidents
FROM accidents a LEFT JOIN casualties c ON a.Accident_Index = c.Accident_Index
GROUP BY a.Police_Force_Code
"""

YEAR_PIVOT_SQL = (
    "WITH j AS (SELECT First_Road_Class_Code, Accident_Index AS k, substring(Date_Of_Accident, 7, 4) AS yr "
    "FROM accidents) SELECT First_Road_Class_Code, count(DISTINCT k) AS total, "
    + ", ".join(f"count(DISTINCT k) FILTER (WHERE yr = '{y}') AS y{y}" for y in REPORT_YEARS)
    + " FROM j GROUP BY First_Road_Class_Code"
)

YEAR_FATAL_PIVOT_SQL = (
    "WITH j AS (SELECT Urban_or_Rural_Area_Code, Accident_Index AS k, substring(Date_Of_Accident, 7, 4) AS yr, "
    f"coalesce(({_LOOSE_INT.format(c='Accident_Severity_Code')}) = 1, false) AS fatal FROM accidents) "
    "SELECT Urban_or_Rural_Area_Code, count(DISTINCT k) FILTER (WHERE fatal) AS fatal_total, "
    + _years_sql("k", "fatal_", "fatal")
    + " FROM j GROUP BY Urban_or_Rural_Area_Code"
)

ROLLING_YEAR_CASUALTIES_SQL = """
WITH found AS (
  SELECT d.Type, a.Accident_Index || ':' || c.Vehicle_Reference || ':' || c.Casualty_Reference AS casualty,
         CASE WHEN c.Casualty_Severity_Code IN (1, 2)
               AND regexp_matches(a.Date_Of_Accident, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
              THEN date_trunc('month', TRY_STRPTIME(a.Date_Of_Accident, '%d/%m/%Y'))::DATE END AS dated
  FROM accidents a JOIN casualties c ON a.Accident_Index = c.Accident_Index
  LEFT JOIN (SELECT Type_Code, Type FROM code_lists WHERE file_name = 'Local_Authority_District_Code.csv') d
    ON a.Local_Authority_District_Code = d.Type_Code),
grid AS (
  SELECT t.Type, m.month::DATE AS month FROM (SELECT DISTINCT Type FROM found) t,
         (SELECT unnest(generate_series(DATE '2005-12-01', DATE '2014-12-01', INTERVAL 1 MONTH)) AS month) m)
SELECT g.Type, g.month,
       count(DISTINCT casualty) FILTER (WHERE dated > g.month - INTERVAL 12 MONTH) AS Casualties_12_Months,
       CASE WHEN g.month >= DATE '2006-12-01'
            THEN count(DISTINCT casualty) FILTER (WHERE dated <= g.month - INTERVAL 12 MONTH) END AS Previous_12_Months
FROM grid g LEFT JOIN found f
  ON f.Type IS NOT DISTINCT FROM g.Type AND dated <= g.month AND dated > g.month - INTERVAL 24 MONTH
GROUP BY g.Type, g.month
"""
