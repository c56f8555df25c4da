"""Runnable jobs: each takes a Spark session and a folder of source tables.

The folder holds one Parquet table per input (``accidents.parquet``,
``vehicles.parquet``, ``casualties.parquet``, ``feed_lines.parquet``,
``code_lists.parquet``, ``run_parameters.parquet``). Every job reads the whole
tables it needs and returns a lazy DataFrame; jobs that store tables write them
into a fresh catalog database of their own, so runs never collide.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfacts.functions import columns as C
from roadfacts.operators import joins, lookups, quality
from roadfacts.plans import (
    arrivals,
    cluster_sites,
    conditions,
    curate,
    deliveries,
    districts,
    facts_by_index,
    history,
    hot_spots,
    loads,
    period_counts,
    proximity,
    reports,
)
from roadfacts.sources import feed as feedmod
from roadfacts.sources import parameters
from roadfacts.sources.schemas import INGEST_COLUMNS
from roadfacts.warehouse import sinks
from roadfacts.warehouse.tables import Warehouse, shared_folder

DEFAULT_RUN_DATE = dt.date(2015, 7, 1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [table(spark, folder, n) for n in names]


# -- joins, decodes and column features ----------------------------------------


def join_accident_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Each accident row paired with each vehicle row of the same index."""
    a, v = _inputs(spark, folder, "accidents", "vehicles")
    return joins.accident_vehicles(
        a.select("Accident_Index", "Date_Of_Accident", "Local_Authority_District_Code"),
        v.select("Accident_Index", "Vehicle_Reference_Code", "Vehicle_Manoeuvre_Code"),
    )


def join_vehicle_casualties(spark: SparkSession, folder: str) -> DataFrame:
    """Casualties attached to the vehicles they travelled in, within accidents."""
    a, v, c = _inputs(spark, folder, "accidents", "vehicles", "casualties")
    av = joins.accident_vehicles(a.select("Accident_Index"), v.select("Accident_Index", "Vehicle_Reference_Code"))
    rows = joins.vehicle_casualties(
        av, c.select("Accident_Index", "Vehicle_Reference", "Casualty_Reference", "Casualty_Severity_Code")
    )
    return rows.select(
        "Accident_Index", "Vehicle_Reference_Code", "Vehicle_Reference", "Casualty_Reference", "Casualty_Severity_Code"
    )


def join_accident_casualties(spark: SparkSession, folder: str) -> DataFrame:
    """Each accident row paired with each casualty row of the same index."""
    a, c = _inputs(spark, folder, "accidents", "casualties")
    return joins.accident_casualties(
        a.select("Accident_Index", "Local_Authority_District_Code", "Date_Of_Accident"),
        c.select("Accident_Index", "Vehicle_Reference", "Casualty_Reference", "Casualty_Severity_Code"),
    )


def decode_code_column(spark: SparkSession, folder: str) -> DataFrame:
    """Every accident row with its district label (NULL when unlisted)."""
    a, lists = _inputs(spark, folder, "accidents", "code_lists")
    rows = a.select("Accident_Index", "Local_Authority_District_Code")
    return lookups.decode(
        rows,
        "Local_Authority_District_Code",
        lookups.code_list(lists, reports.DISTRICT_LIST),
        "Local_Authority_District_Type",
    )


def decode_text_code(spark: SparkSession, folder: str) -> DataFrame:
    """Every accident row with the label of its text severity code."""
    a, lists = _inputs(spark, folder, "accidents", "code_lists")
    rows = a.select("Accident_Index", "Accident_Severity_Code")
    return lookups.decode_text_code(
        rows,
        "Accident_Severity_Code",
        lookups.code_list(lists, reports.ACCIDENT_SEVERITY_LIST),
        "Accident_Severity_Type",
    )


def decode_headerless_code_list(
    spark: SparkSession, folder: str, file_name: str = "codes/Junction_Detail_Code.csv"
) -> DataFrame:
    """Label each accident's junction detail from a delivered headerless code list.

    The list is the latest delivery of ``file_name``; a code with two labels
    makes the job fail.
    """
    a, feed = _inputs(spark, folder, "accidents", "feed_lines")
    lines = feedmod.latest_deliveries(feed.where(F.col("file_name") == F.lit(file_name)))
    codes = lookups.require_single_labels(
        lookups.headerless_code_list(lines.where(F.col("line") != F.lit("")))
    )
    rows = a.select("Accident_Index", "Junction_Detail_Code")
    return lookups.decode(rows, "Junction_Detail_Code", codes, "Junction_Detail_Type")


def casualty_key(spark: SparkSession, folder: str, sep: str = ":", focus_year: str = "2014") -> DataFrame:
    """Composite casualty key and its focus-year form for casualties with an accident."""
    a, c = _inputs(spark, folder, "accidents", "casualties")
    rows = joins.accident_casualties(
        a.select("Accident_Index", "Date_Of_Accident"),
        c.select("Accident_Index", "Vehicle_Reference", "Casualty_Reference"),
    )
    key = C.casualty_key("Accident_Index", "Vehicle_Reference", "Casualty_Reference", sep)
    return rows.select(
        "Accident_Index",
        "Vehicle_Reference",
        "Casualty_Reference",
        key.alias("CasualtyID"),
        C.when_year(key, "Date_Of_Accident", focus_year).alias("CasualtyID_focus"),
    )


def event_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Event timestamp, year text and hour text of every accident row."""
    a = table(spark, folder, "accidents")
    return a.select(
        "Accident_Index",
        "Date_Of_Accident",
        "Time_Of_Accident",
        C.event_timestamp("Date_Of_Accident", "Time_Of_Accident").alias("Accident_Timestamp"),
        C.year_text("Date_Of_Accident").alias("Year"),
        C.hour_text("Time_Of_Accident").alias("AccidentHour"),
    )


def peak_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday and peak-time flags of every accident row (1 or NULL)."""
    a = table(spark, folder, "accidents")
    return a.select(
        "Accident_Index",
        "Day_of_Week_Code",
        "Time_Of_Accident",
        C.weekday_flag("Day_of_Week_Code").cast("int").alias("WeekDay"),
        C.peak_flag("Day_of_Week_Code", "Time_Of_Accident").cast("int").alias("AccidentPeakTimeFlag"),
    )


def table_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` accident rows by index, then every other column in order."""
    a = table(spark, folder, "accidents")
    return sinks.preview(a, n).select(
        "Accident_Index", "Accident_Severity_Code", "Date_Of_Accident", "Time_Of_Accident", "Local_Authority_District_Code"
    )


def ingest_stamp(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Every accident row stamped with the run date's zero-padded texts."""
    a = table(spark, folder, "accidents")
    return a.select("Accident_Index").withColumns(C.ingest_stamp(run_date))


# -- curated fact and reports ---------------------------------------------------


def _curated(spark: SparkSession, folder: str, sep: str = ":") -> DataFrame:
    a, v, c, lists = _inputs(spark, folder, "accidents", "vehicles", "casualties", "code_lists")
    return curate.curated_fact(a, v, c, lists, sep=sep)


def curate_core_facts(
    spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE, sep: str = ":"
) -> DataFrame:
    """Build the curated fact, store it whole (stamped, day-partitioned), return it."""
    wh = Warehouse.fresh(spark)
    stored = wh.overwrite(_curated(spark, folder, sep), "curated_fact", run_date)
    return stored.select(*curate.CURATED_COLUMNS)


def curate_facts_stored_by_index(spark: SparkSession, folder: str, sep: str = ":") -> DataFrame:
    """Store the extracts by accident index, then curate them without moving their rows again."""
    a, v, c, lists = _inputs(spark, folder, "accidents", "vehicles", "casualties", "code_lists")
    wh = Warehouse.fresh(spark)
    facts_by_index.store(wh, {"accidents": a, "vehicles": v, "casualties": c})
    return facts_by_index.curate_stored(wh, lists, sep)


def accidents_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents by district label, overall and per year; also written as one CSV file."""
    a, lists = _inputs(spark, folder, "accidents", "code_lists")
    report = reports.accidents_by_area(a, lists)
    return sinks.published(report, "accidents_by_area", sinks.accidents_by_area_order())


def accidents_by_area_csv_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write accidents by area as one CSV file with a header, then read it back."""
    a, lists = _inputs(spark, folder, "accidents", "code_lists")
    path = sinks.report_folder(spark, "accidents_by_area")
    sinks.write_single_csv(reports.accidents_by_area(a, lists), path, sinks.accidents_by_area_order())
    return sinks.read_report_lines(spark, path, ["LocalAuthority STRING", "Accidents BIGINT", "Fatal_Accidents BIGINT"])


def accidents_by_area_and_year(spark: SparkSession, folder: str) -> DataFrame:
    a, lists = _inputs(spark, folder, "accidents", "code_lists")
    return reports.accidents_by_area_and_year(a, lists)


def approx_accidents_by_area(spark: SparkSession, folder: str) -> DataFrame:
    a, lists = _inputs(spark, folder, "accidents", "code_lists")
    return reports.approx_accidents_by_area(a, lists)


def distinct_accidents_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accidents per area in every year and winter, from daily summaries of extract and deliveries."""
    a, feed, lists = _inputs(spark, folder, "accidents", "feed_lines", "code_lists")
    wh = Warehouse.fresh(spark)
    period_counts.add_summaries(wh, a)
    summaries = period_counts.add_summaries(wh, feedmod.read_entity_records(feed, "accidents"))
    first, last = summaries.agg(F.min("day"), F.max("day")).first()
    periods = period_counts.years_and_winters(first, last) if first else []
    return period_counts.distinct_in_periods(summaries, periods, lists)


def fatalities_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """People killed per district label; also written as one CSV file."""
    a, c, lists = _inputs(spark, folder, "accidents", "casualties", "code_lists")
    report = reports.fatalities_by_area(a, c, lists)
    return sinks.published(report, "fatalities_by_area", ["Type"])


def approx_fatalities_by_area(spark: SparkSession, folder: str) -> DataFrame:
    a, c, lists = _inputs(spark, folder, "accidents", "casualties", "code_lists")
    return reports.approx_fatalities_by_area(a, c, lists)


def fatalities_by_police_force(spark: SparkSession, folder: str) -> DataFrame:
    a, c, lists = _inputs(spark, folder, "accidents", "casualties", "code_lists")
    return reports.fatalities_by_police_force(a, c, lists)


def _stored_curated(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    wh = Warehouse.fresh(spark)
    return wh.overwrite(_curated(spark, folder), "curated_fact", run_date)


def peak_casualties_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Peak-time casualties per severity label, read from the stored curated table."""
    report = reports.peak_casualties_by_severity(_stored_curated(spark, folder))
    return sinks.published(report, "peak_casualties_by_severity", ["Casualty_Severity_Type"])


def peak_casualties_by_road_class(spark: SparkSession, folder: str) -> DataFrame:
    """Peak-time casualties per road class label, read from the stored curated table."""
    report = reports.peak_casualties_by_road_class(_stored_curated(spark, folder))
    return sinks.published(report, "peak_casualties_by_road_class", ["First_Road_Class_Type"])


def casualties_by_hour_and_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.casualties_by_hour_and_weekday(_curated(spark, folder))


def peak_share_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return reports.peak_share_by_area(_curated(spark, folder))


def casualty_severity_by_driver_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return reports.casualty_severity_by_driver_age_band(_curated(spark, folder))


def manoeuvre_fatality_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.manoeuvre_fatality_rate(_curated(spark, folder))


def distinct_count_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_count_by_group(table(spark, folder, "accidents"))


def conditional_distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    a, c = _inputs(spark, folder, "accidents", "casualties")
    return reports.conditional_distinct_count(a, c)


def year_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_pivot(table(spark, folder, "accidents"))


def year_fatal_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_fatal_pivot(table(spark, folder, "accidents"))


def area_figures_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How the deliveries restate each area's accident figures."""
    a, feed, lists = _inputs(spark, folder, "accidents", "feed_lines", "code_lists")
    return reports.area_restatement(a, loads.upsert_from_feed(a, feed), lists)


def rolling_year_serious_casualties_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """People killed or seriously injured per area over rolling twelve months."""
    a, c, lists = _inputs(spark, folder, "accidents", "casualties", "code_lists")
    return reports.rolling_year_casualties(a, c, lists)


def accident_cluster_sites(spark: SparkSession, folder: str, distance: int = 50) -> DataFrame:
    """Sites where accidents lie within ``distance`` metres of each other, directly or through others."""
    return cluster_sites.cluster_sites(table(spark, folder, "accidents"), distance)


def accident_hot_spots(spark: SparkSession, folder: str, size: int = 1000) -> DataFrame:
    """Grid cells of ``size`` metres with the significance of the accidents in and around them."""
    return hot_spots.hot_spots(table(spark, folder, "accidents"), size)


def recover_missing_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the accidents with recovered district codes; return the rows whose own code is missing or unknown."""
    a, lists = _inputs(spark, folder, "accidents", "code_lists")
    filled = districts.filled(districts.with_recovered_districts(a, lists)).select(*a.columns)
    Warehouse.fresh(spark).overwrite(filled, "accidents_recovered", partitioned=False)
    columns = ["Accident_Index", districts.AREA, districts.CODE]
    rows = districts.with_recovered_districts(a.select(*columns), lists)
    return rows.where("recovered").select(*columns, districts.RECOVERED)


def accidents_reported_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of indexes that may be one accident, with the weight of the evidence."""
    return proximity.reported_twice(table(spark, folder, "accidents"))


def earlier_accidents_near_fatal_ones(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest accidents that happened before each fatal one."""
    return proximity.earlier_nearby(table(spark, folder, "accidents"), k)


def condition_combinations_raising_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of conditions with a greater share of serious accidents than any part of them."""
    return conditions.raising_combinations(table(spark, folder, "accidents"))


def severity_odds_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """How much each condition by itself raises the odds that an accident is serious."""
    return conditions.severity_odds(table(spark, folder, "accidents"))


# -- data checks ----------------------------------------------------------------


def orphan_records_report(spark: SparkSession, folder: str) -> DataFrame:
    a, v, c = _inputs(spark, folder, "accidents", "vehicles", "casualties")
    return quality.orphan_records(a, v, c)


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    a, v, c = _inputs(spark, folder, "accidents", "vehicles", "casualties")
    return quality.duplicate_rows_report(a, v, c)


def vehicle_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    a, v, c = _inputs(spark, folder, "accidents", "vehicles", "casualties")
    return quality.count_mismatch(a, v, c)


def severity_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    a, c = _inputs(spark, folder, "accidents", "casualties")
    return quality.severity_mismatch(a, c)


def invalid_date_time_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_date_time(table(spark, folder, "accidents"))


def code_list_validation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.code_list_findings(table(spark, folder, "code_lists"))


def casualty_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_collisions(table(spark, folder, "casualties"))


def hot_key_profile(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    v, c = _inputs(spark, folder, "vehicles", "casualties")
    return quality.hot_keys(v, "vehicles", share).unionByName(quality.hot_keys(c, "casualties", share))


def raw_line_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_line_count(table(spark, folder, "feed_lines"))


def validate_feed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_deliveries(table(spark, folder, "feed_lines"))


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Store faulty delivered records in a quarantine table and the clean ones per entity."""
    feed = table(spark, folder, "feed_lines")
    wh = Warehouse.fresh(spark)
    for entity in feedmod.ENTITIES:
        wh.overwrite(quality.clean_records(feed, entity), f"{entity}_records", partitioned=False)
    return wh.overwrite(quality.quarantined_records(feed), "quarantined_records", partitioned=False)


def late_records_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_records(table(spark, folder, "feed_lines"))


# -- sources ----------------------------------------------------------------------


def read_accident_records(spark: SparkSession, folder: str) -> DataFrame:
    return feedmod.read_entity_records(table(spark, folder, "feed_lines"), "accidents")


def read_vehicle_records(spark: SparkSession, folder: str) -> DataFrame:
    return feedmod.read_entity_records(table(spark, folder, "feed_lines"), "vehicles")


def read_casualty_records(spark: SparkSession, folder: str) -> DataFrame:
    return feedmod.read_entity_records(table(spark, folder, "feed_lines"), "casualties")


def read_code_list(spark: SparkSession, folder: str, file_name: str = "Casualty_Severity_Code.csv") -> DataFrame:
    return lookups.code_list(table(spark, folder, "code_lists"), file_name)


def read_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return parameters.read_parameters(table(spark, folder, "run_parameters"))


def write_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean run parameters as the parameter table and read them back."""
    pairs = parameters.read_parameters(table(spark, folder, "run_parameters"))
    return parameters.write_parameters(Warehouse.fresh(spark), pairs)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    names = ["accidents", "vehicles", "casualties", "feed_lines", "code_lists", "run_parameters"]
    return sinks.row_counts({n: table(spark, folder, n) for n in names})


# -- loads -------------------------------------------------------------------------


def load_core_full_refresh(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Replace the three entity tables with the extracts; report rows stored."""
    a, v, c = _inputs(spark, folder, "accidents", "vehicles", "casualties")
    wh = Warehouse.fresh(spark)
    return loads.full_refresh(wh, {"accidents": a, "vehicles": v, "casualties": c}, run_date)


def load_code_list_folder(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_code_list_folder(Warehouse.fresh(spark), table(spark, folder, "code_lists"))


def _delta(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    return loads.delta_refresh(wh, table(spark, folder, "feed_lines"), entity)


def delta_refresh_accidents(spark: SparkSession, folder: str) -> DataFrame:
    return _delta(spark, folder, "accidents")


def delta_refresh_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return _delta(spark, folder, "vehicles")


def delta_refresh_casualties(spark: SparkSession, folder: str) -> DataFrame:
    return _delta(spark, folder, "casualties")


def drop_ingest_day(spark: SparkSession, folder: str, day: dt.date = dt.date(2015, 7, 5)) -> DataFrame:
    """Drop one ingest day of the delta-loaded accidents table; rows per remaining day."""
    wh = Warehouse.fresh(spark)
    loads.delta_refresh(wh, table(spark, folder, "feed_lines"), "accidents")
    wh.drop_day("accidents", day)
    return wh.day_counts("accidents")


def read_ingest_day(spark: SparkSession, folder: str, day: dt.date = dt.date(2015, 7, 10)) -> DataFrame:
    wh = Warehouse.fresh(spark)
    loads.delta_refresh(wh, table(spark, folder, "feed_lines"), "accidents")
    return wh.read_day("accidents", day).select(
        "Accident_Index", "Accident_Severity_Code", "Date_Of_Accident", "Time_Of_Accident", *C.ingest_stamp_values(day)
    )


def reconcile_load_counts(spark: SparkSession, folder: str, tolerance: int = 2) -> DataFrame:
    feed = table(spark, folder, "feed_lines")
    wh = Warehouse.fresh(spark)
    loads.delta_refresh_all(wh, feed)
    return loads.reconcile(wh, feed, tolerance)


def replay_deliveries_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Apply deliveries in order, stop half-way with one applied but not logged, then resume.

    The resumed run applies that delivery again; the tables end as one
    uninterrupted pass leaves them.
    """
    feed = table(spark, folder, "feed_lines")
    wh = Warehouse.fresh(spark)
    every = loads.delivery_summary(feed)
    half = len(every) // 2
    loads.replay(wh, feed, stop_after=half)
    if half < len(every):
        loads.apply_run(wh, feed, every[:half], [every[half]], log=False)
    loads.replay(wh, feed)
    return loads.entity_day_counts(wh)


def upsert_accidents_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest delivered accident versions into the extract and store it."""
    a, feed = _inputs(spark, folder, "accidents", "feed_lines")
    stored = Warehouse.fresh(spark).overwrite(loads.upsert_from_feed(a, feed), "accidents_merged", partitioned=False)
    return stored.select(
        "Accident_Index", "Accident_Severity_Code", "Date_Of_Accident", "Time_Of_Accident",
        "Local_Authority_District_Code", "Number_of_Vehicles", "Number_of_Casualties", "source",
    )


def curate_delivered_facts(spark: SparkSession, folder: str, sep: str = ":") -> DataFrame:
    """Curate the fact from the day-partitioned tables built by the daily refresh."""
    feed, lists = _inputs(spark, folder, "feed_lines", "code_lists")
    wh = Warehouse.fresh(spark)
    t = loads.delta_refresh_all(wh, feed)
    fact = curate.curated_fact(t["accidents"], t["vehicles"], t["casualties"], lists, sep=sep)
    return wh.overwrite(fact, "curated_fact", partitioned=False)


def curated_fact_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest day of the accidents, how completely their curated rows are decoded."""
    feed, lists = _inputs(spark, folder, "feed_lines", "code_lists")
    t = loads.delta_refresh_all(Warehouse.fresh(spark), feed)
    days = t["accidents"].withColumn("ingest_day", C.ingest_day(*INGEST_COLUMNS))
    fact = curate.curated_fact(days, t["vehicles"], t["casualties"], lists, keep=["ingest_day"])
    return deliveries.decode_coverage(days.select("ingest_day").distinct(), fact)


def deliveries_superseded_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file, what its latest delivery changed against earlier ones."""
    return deliveries.superseded(table(spark, folder, "feed_lines"))


def accident_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of each accident, from the extract and all deliveries, with its period."""
    a, feed = _inputs(spark, folder, "accidents", "feed_lines")
    return Warehouse.fresh(spark).overwrite(history.version_history(a, feed), "accident_history", partitioned=False)


def delivered_codes_against_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest day and code column, how far delivered values are from those of the extract."""
    return arrivals.codes_against_extract(delta_refresh_accidents(spark, folder), table(spark, folder, "accidents"))


def recent_accidents_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the accidents reported so far and an estimate that includes those still to come."""
    return arrivals.recent_estimate(delta_refresh_accidents(spark, folder))


def daily_refresh_of_lasting_warehouse(
    spark: SparkSession, folder: str, database: str | None = None, extract_day: dt.date = dt.date(2015, 6, 30)
) -> DataFrame:
    """Load the extracts into a named warehouse, then each delivery day in a run of its own.

    Without ``database``, a new one is made. Returns stored rows per entity and ingest day.
    """
    a, v, c, feed = _inputs(spark, folder, "accidents", "vehicles", "casualties", "feed_lines")
    wh = Warehouse(spark, database) if database else Warehouse.fresh(spark)
    loads.full_refresh(wh, {"accidents": a, "vehicles": v, "casualties": c}, extract_day)
    summary = loads.delivery_summary(feed)
    for day in sorted({d.day for d in summary}):
        loads.refresh_day(Warehouse(spark, wh.database), feed, [d for d in summary if d.day == day])
    return loads.stored_days(wh)


def _all_reports(accidents: DataFrame, casualties: DataFrame, curated: DataFrame, lists: DataFrame) -> dict[str, tuple]:
    """The four published reports, each with the order of its rows."""
    return {
        "accidents_by_area": (reports.accidents_by_area(accidents, lists), sinks.accidents_by_area_order()),
        "peak_casualties_by_severity": (reports.peak_casualties_by_severity(curated), ["Casualty_Severity_Type"]),
        "peak_casualties_by_road_class": (reports.peak_casualties_by_road_class(curated), ["First_Road_Class_Type"]),
        "fatalities_by_area": (reports.fatalities_by_area(accidents, casualties, lists), ["Type"]),
    }


def publish_reports_after_daily_refresh(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Refresh the lasting warehouse day by day, curate all it holds, and publish the four reports anew.

    Returns the total of every row of every report, as ``(report, label, total)``.
    """
    wh = Warehouse(spark, database) if database else Warehouse.fresh(spark)
    daily_refresh_of_lasting_warehouse(spark, folder, wh.database)
    lists = table(spark, folder, "code_lists")
    a, v, c = (wh.table(entity).drop(*INGEST_COLUMNS) for entity in feedmod.ENTITIES)
    curated = wh.overwrite(curate.curated_fact(a, v, c, lists), "curated_fact", partitioned=False)
    totals = {"accidents_by_area": "Accidents", "fatalities_by_area": "TotalFatalities"}
    parts = []
    for name, (report, order) in _all_reports(a, c, curated, lists).items():
        rows = sinks.published(report, name, order)
        total = F.col(totals.get(name, "Casualty_Total")).cast("long").alias("total")
        parts.append(rows.select(F.lit(name).alias("report"), F.col(rows.columns[0]).alias("label"), total))
    return reduce(DataFrame.unionByName, parts)


def end_to_end_refresh_and_reports(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Load code lists and extracts, curate, and write the four reports as CSV files.

    Returns one row per stored table and report with its row count.
    """
    a, v, c, lists = _inputs(spark, folder, "accidents", "vehicles", "casualties", "code_lists")
    wh = Warehouse.fresh(spark)
    loaded_lists = loads.load_code_list_folder(wh, lists)
    lists = loads.loaded_code_lists(wh, [r["file_name"] for r in lists.select("file_name").distinct().collect()])
    loaded = loads.full_refresh(wh, {"accidents": a, "vehicles": v, "casualties": c}, run_date)
    sa, sv, sc = wh.table("accidents"), wh.table("vehicles"), wh.table("casualties")
    curated = wh.overwrite(curate.curated_fact(sa, sv, sc, lists), "curated_fact", run_date)
    outputs = _all_reports(sa, sc, curated, lists)
    parts = [
        loaded_lists.select(F.lit("code_list").alias("step"), F.col("table_name").alias("name"), "rows"),
        loaded.select(F.lit("load").alias("step"), F.col("entity").alias("name"), "rows"),
        curated.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("curate").alias("step"), F.lit("curated_fact").alias("name"), "rows"),
    ]
    for name, (report, order) in outputs.items():
        path = sinks.report_folder(spark, name)
        sinks.write_single_csv(report, path, order)
        parts.append(
            spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("report").alias("step"), F.lit(name).alias("name"), "rows")
        )
    return reduce(DataFrame.unionByName, parts)


# -- streaming -------------------------------------------------------------------------


def _stream_setup(spark: SparkSession, name: str) -> tuple[Warehouse, str]:
    import uuid

    wh = Warehouse.fresh(spark)
    return wh, f"{shared_folder(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}"


def _feed_glob(folder: str) -> str:
    # A glob, so the stream source lists the one file of the feed table.
    return f"{folder.rstrip('/')}/feed_lines.parque[t]"


def stream_delta_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into the day-partitioned accidents table, stopping and resuming."""
    from roadfacts.streaming import feed_stream

    wh, checkpoint = _stream_setup(spark, "delta_refresh")
    feed_stream.start_delta_refresh(spark, _feed_glob(folder), wh, checkpoint)
    # A restart over the same checkpoint finds nothing new and changes nothing.
    feed_stream.start_delta_refresh(spark, _feed_glob(folder), wh, checkpoint)
    return wh.table("accidents").select(
        "Accident_Index", "Accident_Severity_Code", "Date_Of_Accident", "Time_Of_Accident",
        "Local_Authority_District_Code", "IngestYear", "IngestMonth", "IngestDay",
    )


def stream_accident_counts_by_district(spark: SparkSession, folder: str) -> DataFrame:
    from roadfacts.streaming import feed_stream

    wh, checkpoint = _stream_setup(spark, "counts_by_district")
    feed_stream.start_counts_by_district(spark, _feed_glob(folder), wh, checkpoint)
    return wh.table(feed_stream.COUNTS_TABLE).select("delivery_day", "Local_Authority_District_Code", "accidents")


def stream_latest_accident_state(spark: SparkSession, folder: str) -> DataFrame:
    from roadfacts.streaming import feed_stream

    wh, checkpoint = _stream_setup(spark, "latest_state")
    feed_stream.start_latest_state(spark, _feed_glob(folder), wh, checkpoint)
    return wh.table(feed_stream.LATEST_TABLE).select(
        "Accident_Index", "Accident_Severity_Code", "Date_Of_Accident", "Time_Of_Accident",
        "Local_Authority_District_Code", "delivered_at",
    )


def stream_casualties_awaiting_accident(spark: SparkSession, folder: str) -> DataFrame:
    """Match streamed casualties with their accidents, whichever come first, and show how long each waited."""
    from roadfacts.streaming import waiting

    wh, checkpoint = _stream_setup(spark, "waiting_casualties")
    waiting.start_matching(spark, _feed_glob(folder), table(spark, folder, "accidents"), wh, checkpoint)
    return wh.table(waiting.STATUS).drop("batch")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the source tables registered under their names) for
# the jobs above whose whole result SQL can state.

JOIN_ACCIDENT_VEHICLES_SQL = """
SELECT a.Accident_Index, a.Date_Of_Accident, a.Local_Authority_District_Code, v.Vehicle_Reference_Code,
       v.Vehicle_Manoeuvre_Code
FROM accidents a JOIN vehicles v ON a.Accident_Index = v.Accident_Index
"""

JOIN_VEHICLE_CASUALTIES_SQL = """
SELECT a.Accident_Index, v.Vehicle_Reference_Code, c.Vehicle_Reference, c.Casualty_Reference, c.Casualty_Severity_Code
FROM accidents a JOIN vehicles v ON a.Accident_Index = v.Accident_Index
JOIN casualties c ON c.Accident_Index = a.Accident_Index
 AND (CASE WHEN regexp_matches(c.Vehicle_Reference, '^ *[-+]?[0-9]+ *$')
           THEN TRY_CAST(trim(c.Vehicle_Reference) AS SMALLINT) END) = v.Vehicle_Reference_Code
"""

JOIN_ACCIDENT_CASUALTIES_SQL = """
SELECT a.Accident_Index, a.Local_Authority_District_Code, a.Date_Of_Accident, c.Vehicle_Reference,
       c.Casualty_Reference, c.Casualty_Severity_Code
FROM accidents a JOIN casualties c ON a.Accident_Index = c.Accident_Index
"""

DECODE_CODE_COLUMN_SQL = """
SELECT a.Accident_Index, a.Local_Authority_District_Code, d.Type AS Local_Authority_District_Type
FROM accidents a LEFT JOIN (SELECT Type_Code, Type FROM code_lists
  WHERE file_name = 'Local_Authority_District_Code.csv') d ON a.Local_Authority_District_Code = d.Type_Code
"""

DECODE_TEXT_CODE_SQL = """
SELECT a.Accident_Index, a.Accident_Severity_Code, s.Type AS Accident_Severity_Type
FROM accidents a LEFT JOIN (SELECT Type_Code, Type FROM code_lists WHERE file_name = 'Accident_Severity_Code.csv') s
  ON (CASE WHEN regexp_matches(a.Accident_Severity_Code, '^ *[-+]?[0-9]+ *$')
           THEN TRY_CAST(trim(a.Accident_Severity_Code) AS INTEGER) END) = s.Type_Code
"""

CASUALTY_KEY_SQL = """
SELECT a.Accident_Index, c.Vehicle_Reference, c.Casualty_Reference,
       a.Accident_Index || ':' || c.Vehicle_Reference || ':' || c.Casualty_Reference AS CasualtyID,
       CASE WHEN substring(a.Date_Of_Accident, 7, 4) = '2014'
            THEN a.Accident_Index || ':' || c.Vehicle_Reference || ':' || c.Casualty_Reference END AS CasualtyID_focus
FROM accidents a JOIN casualties c ON a.Accident_Index = c.Accident_Index
"""

EVENT_TIME_PARTS_SQL = """
SELECT Accident_Index, Date_Of_Accident, Time_Of_Accident,
       CASE WHEN regexp_matches(Date_Of_Accident, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
             AND regexp_matches(Time_Of_Accident, '^([01][0-9]|2[0-3]):[0-5][0-9]$')
            THEN TRY_STRPTIME(Date_Of_Accident || ' ' || Time_Of_Accident, '%d/%m/%Y %H:%M') END AS Accident_Timestamp,
       substring(Date_Of_Accident, 7, 4) AS Year, substring(Time_Of_Accident, 1, 2) AS AccidentHour
FROM accidents
"""

PEAK_FLAG_SQL = """
SELECT Accident_Index, Day_of_Week_Code, Time_Of_Accident,
       CASE WHEN Day_of_Week_Code BETWEEN 2 AND 6 THEN 1 END AS WeekDay,
       CASE WHEN Day_of_Week_Code BETWEEN 2 AND 6
             AND (CASE WHEN regexp_matches(substring(Time_Of_Accident, 1, 2), '^ *[-+]?[0-9]+ *$')
                       THEN TRY_CAST(trim(substring(Time_Of_Accident, 1, 2)) AS INTEGER) END) IN (7, 8, 9, 16, 17, 18)
            THEN 1 END AS AccidentPeakTimeFlag
FROM accidents
"""

INGEST_STAMP_SQL = """
SELECT Accident_Index, '2015' AS IngestYear, '07' AS IngestMonth, '01' AS IngestDay FROM accidents
"""

READ_CODE_LIST_SQL = """
SELECT Type_Code, Type FROM code_lists WHERE file_name = 'Casualty_Severity_Code.csv'
"""

READ_PARAMETERS_SQL = """
SELECT trim(Field) AS Field, coalesce(trim(FieldValue), '') AS FieldValue FROM run_parameters WHERE Field IS NOT NULL
"""

ROW_COUNTS_SQL = """
SELECT 'accidents' AS table_name, count(*) AS rows FROM accidents
UNION ALL SELECT 'vehicles', count(*) FROM vehicles
UNION ALL SELECT 'casualties', count(*) FROM casualties
UNION ALL SELECT 'feed_lines', count(*) FROM feed_lines
UNION ALL SELECT 'code_lists', count(*) FROM code_lists
UNION ALL SELECT 'run_parameters', count(*) FROM run_parameters
"""

LOAD_CORE_FULL_REFRESH_SQL = """
SELECT 'accidents' AS entity, count(*) AS rows, '2015' AS IngestYear, '07' AS IngestMonth, '01' AS IngestDay FROM accidents
UNION ALL SELECT 'vehicles', count(*), '2015', '07', '01' FROM vehicles
UNION ALL SELECT 'casualties', count(*), '2015', '07', '01' FROM casualties
"""

LOAD_CODE_LIST_FOLDER_SQL = """
SELECT lower(substring(file_name, 1, length(file_name) - 4)) AS table_name, count(*) AS rows
FROM code_lists WHERE lower(file_name) LIKE '%.csv' GROUP BY file_name
"""


def incremental_curate_changed_accidents(
    spark: SparkSession, folder: str, day: dt.date = dt.date(2015, 7, 10)
) -> DataFrame:
    """Curate the extract once, then apply one delivery day re-curating only its accidents."""
    from roadfacts.plans import incremental

    a, v, c, feed, lists = _inputs(spark, folder, "accidents", "vehicles", "casualties", "feed_lines", "code_lists")
    wh = Warehouse.fresh(spark)
    shared_folder(spark)
    extracts = {"accidents": a, "vehicles": v, "casualties": c}
    incremental.build(wh, extracts, lists)
    return incremental.apply_day(wh, extracts, feed, lists, day).select(*curate.CURATED_COLUMNS)
