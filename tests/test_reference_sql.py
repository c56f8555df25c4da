"""Each job agrees with its reference SQL (run by DuckDB) on the test tables."""

from __future__ import annotations

import pytest

from roadfacts import jobs
from roadfacts.operators import quality
from roadfacts.plans import curate, reports

from .compare import differences

CURATED = curate.CURATED_FACT_SQL
CASES = {
    "curate_core_facts": (jobs.curate_core_facts, CURATED),
    "join_accident_vehicles": (jobs.join_accident_vehicles, jobs.JOIN_ACCIDENT_VEHICLES_SQL),
    "join_vehicle_casualties": (jobs.join_vehicle_casualties, jobs.JOIN_VEHICLE_CASUALTIES_SQL),
    "join_accident_casualties": (jobs.join_accident_casualties, jobs.JOIN_ACCIDENT_CASUALTIES_SQL),
    "decode_code_column": (jobs.decode_code_column, jobs.DECODE_CODE_COLUMN_SQL),
    "decode_text_code": (jobs.decode_text_code, jobs.DECODE_TEXT_CODE_SQL),
    "casualty_key": (jobs.casualty_key, jobs.CASUALTY_KEY_SQL),
    "event_time_parts": (jobs.event_time_parts, jobs.EVENT_TIME_PARTS_SQL),
    "peak_flag": (jobs.peak_flag, jobs.PEAK_FLAG_SQL),
    "ingest_stamp": (jobs.ingest_stamp, jobs.INGEST_STAMP_SQL),
    "read_code_list": (jobs.read_code_list, jobs.READ_CODE_LIST_SQL),
    "read_parameters": (jobs.read_parameters, jobs.READ_PARAMETERS_SQL),
    "write_parameters": (jobs.write_parameters, jobs.READ_PARAMETERS_SQL),
    "row_counts": (jobs.row_counts, jobs.ROW_COUNTS_SQL),
    "load_core_full_refresh": (jobs.load_core_full_refresh, jobs.LOAD_CORE_FULL_REFRESH_SQL),
    "load_code_list_folder": (jobs.load_code_list_folder, jobs.LOAD_CODE_LIST_FOLDER_SQL),
    "orphan_records_report": (jobs.orphan_records_report, quality.ORPHAN_RECORDS_SQL),
    "duplicate_rows_report": (jobs.duplicate_rows_report, quality.DUPLICATE_ROWS_SQL),
    "vehicle_count_mismatch": (jobs.vehicle_count_mismatch, quality.COUNT_MISMATCH_SQL),
    "severity_mismatch": (jobs.severity_mismatch, quality.SEVERITY_MISMATCH_SQL),
    "invalid_date_time_report": (jobs.invalid_date_time_report, quality.INVALID_DATE_TIME_SQL),
    "code_list_validation": (jobs.code_list_validation, quality.CODE_LIST_FINDINGS_SQL),
    "casualty_key_collisions": (jobs.casualty_key_collisions, quality.KEY_COLLISIONS_SQL),
    "hot_key_profile": (jobs.hot_key_profile, quality.HOT_KEYS_SQL),
    "accidents_by_area": (jobs.accidents_by_area, reports.ACCIDENTS_BY_AREA_SQL),
    "accidents_by_area_and_year": (jobs.accidents_by_area_and_year, reports.ACCIDENTS_BY_AREA_AND_YEAR_SQL),
    "fatalities_by_area": (jobs.fatalities_by_area, reports.FATALITIES_BY_AREA_SQL),
    "fatalities_by_police_force": (jobs.fatalities_by_police_force, reports.FATALITIES_BY_POLICE_FORCE_SQL),
    "peak_casualties_by_severity": (
        jobs.peak_casualties_by_severity, reports.peak_casualties_sql(CURATED, "Casualty_Severity_Type")),
    "peak_casualties_by_road_class": (
        jobs.peak_casualties_by_road_class, reports.peak_casualties_sql(CURATED, "First_Road_Class_Type")),
    "casualties_by_hour_and_weekday": (
        jobs.casualties_by_hour_and_weekday, reports.curated_profile_sql(CURATED, "casualties_by_hour_and_weekday")),
    "peak_share_by_area": (jobs.peak_share_by_area, reports.curated_profile_sql(CURATED, "peak_share_by_area")),
    "casualty_severity_by_driver_age_band": (
        jobs.casualty_severity_by_driver_age_band,
        reports.curated_profile_sql(CURATED, "casualty_severity_by_driver_age_band"),
    ),
    "manoeuvre_fatality_rate": (
        jobs.manoeuvre_fatality_rate, reports.curated_profile_sql(CURATED, "manoeuvre_fatality_rate")),
    "distinct_count_by_group": (jobs.distinct_count_by_group, reports.DISTINCT_COUNT_BY_GROUP_SQL),
    "conditional_distinct_count": (jobs.conditional_distinct_count, reports.CONDITIONAL_DISTINCT_COUNT_SQL),
    "year_pivot": (jobs.year_pivot, reports.YEAR_PIVOT_SQL),
    "year_fatal_pivot": (jobs.year_fatal_pivot, reports.YEAR_FATAL_PIVOT_SQL),
    "rolling_year_serious_casualties_by_area": (
        jobs.rolling_year_serious_casualties_by_area, reports.ROLLING_YEAR_CASUALTIES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf_small"])
def test_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    job, sql = CASES[name]
    problem = differences(job(spark, path), path, sql)
    assert problem is None, problem
