"""Reports published from a warehouse equal those made from the same rows directly."""

from __future__ import annotations

from collections import Counter

from roadfacts import jobs
from roadfacts.plans import curate, reports
from roadfacts.sources import feed as feedmod


def direct_totals(accidents, vehicles, casualties, lists):
    curated = curate.curated_fact(accidents, vehicles, casualties, lists)
    made = {
        "accidents_by_area": (reports.accidents_by_area(accidents, lists), "Accidents"),
        "peak_casualties_by_severity": (reports.peak_casualties_by_severity(curated), "Casualty_Total"),
        "peak_casualties_by_road_class": (reports.peak_casualties_by_road_class(curated), "Casualty_Total"),
        "fatalities_by_area": (reports.fatalities_by_area(accidents, casualties, lists), "TotalFatalities"),
    }
    return Counter((name, r[0], r[total]) for name, (report, total) in made.items() for r in report.collect())


def test_reports_cover_the_extract_and_all_deliveries(spark, sf_small, tmp_path):
    names = [*feedmod.ENTITIES, "code_lists"]
    tables = {n: jobs.table(spark, sf_small, n) for n in names}
    feed = jobs.table(spark, sf_small, "feed_lines").where("file_name rlike '_2015070[1-3]_'")
    for name, rows in {**tables, "feed_lines": feed}.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    got = Counter(map(tuple, jobs.publish_reports_after_daily_refresh(spark, str(tmp_path)).collect()))
    every = [tables[e].unionByName(feedmod.day_records(feed, e).select(tables[e].columns)) for e in feedmod.ENTITIES]
    assert got == direct_totals(*every, tables["code_lists"])


def test_the_whole_chain_counts_every_table_and_report(spark, sf_small):
    rows = {(r["step"], r["name"]): r["rows"] for r in jobs.end_to_end_refresh_and_reports(spark, sf_small).collect()}
    extracts = [jobs.table(spark, sf_small, n) for n in (*feedmod.ENTITIES, "code_lists")]
    labels = Counter(name for name, _, _ in direct_totals(*extracts).elements())
    assert {name: n for (step, name), n in rows.items() if step == "report"} == labels
    assert [rows["load", e] for e in feedmod.ENTITIES] == [t.count() for t in extracts[:3]]
    assert rows["curate", "curated_fact"] == jobs.curate_core_facts(spark, sf_small).count()
