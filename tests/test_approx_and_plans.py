"""Approximate reports stay within their error bound; plans keep their shape."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from roadfacts import jobs
from roadfacts.plans import reports
from roadfacts.warehouse.tables import Warehouse


def _within(exact: int, est: int) -> bool:
    if exact == 0:
        return est == 0
    if exact < 20:
        return abs(est - exact) <= 1
    return abs(est - exact) <= 0.05 * exact


def test_approx_accidents_by_area(spark, sf_mid):
    exact = {r["LocalAuthority"]: r for r in jobs.accidents_by_area(spark, sf_mid).collect()}
    approx = {r["LocalAuthority"]: r for r in jobs.approx_accidents_by_area(spark, sf_mid).collect()}
    assert set(exact) == set(approx)
    checks = [
        _within(exact[k][m], approx[k][m]) for k in exact for m in ("Accidents", "Fatal_Accidents")
    ]
    assert sum(checks) >= 0.95 * len(checks)
    assert all(approx[k]["Fatal_Accidents"] == 0 for k in exact if exact[k]["Fatal_Accidents"] == 0)


def test_approx_fatalities_by_area(spark, sf_mid):
    exact = {r["Type"]: r for r in jobs.fatalities_by_area(spark, sf_mid).collect()}
    approx = {r["Type"]: r for r in jobs.approx_fatalities_by_area(spark, sf_mid).collect()}
    assert set(exact) == set(approx)
    checks = [_within(exact[k][m], approx[k][m]) for k in exact for m in ("TotalFatalities", "Fatalities2014")]
    assert sum(checks) >= 0.95 * len(checks)


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_distinct_counts_do_not_copy_rows(spark, sf_small):
    accidents, lists = (jobs.table(spark, sf_small, n) for n in ("accidents", "code_lists"))
    plan = _plan(reports.accidents_by_area(accidents, lists))
    assert "Expand" not in plan
    assert "BroadcastHashJoin" in plan


def test_no_python_in_plans(spark, sf_small):
    for name in ["curate_core_facts", "read_accident_records", "validate_feed_deliveries", "orphan_records_report"]:
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_peak_filter_reaches_stored_table_scan(spark, sf_small):
    fact = Warehouse.fresh(spark).overwrite(jobs.curate_core_facts(spark, sf_small), "curated_fact", partitioned=False)
    plan = _plan(reports.peak_casualties_by_severity(fact))
    assert "EqualTo(AccidentPeakTimeFlag,1)" in plan


def test_ingest_day_read_prunes_partitions(spark, sf_small):
    plan = _plan(jobs.read_ingest_day(spark, sf_small))
    assert "PartitionFilters: [isnotnull(IngestYear" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.year_pivot(spark, sf_small))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("Speed_limit" not in s for s in schemas)
