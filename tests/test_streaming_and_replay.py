"""Streaming and resumable loads end as one clean batch pass leaves the tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadfacts import jobs
from roadfacts.operators import quality
from roadfacts.plans import incremental, loads
from roadfacts.sources import feed as feedmod
from roadfacts.streaming import feed_stream
from roadfacts.warehouse import sinks
from roadfacts.warehouse.tables import Warehouse


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    """Many buckets although the tables are small."""
    monkeypatch.setattr(incremental, "BUCKET_KEYS", 100)
    monkeypatch.setattr(feed_stream, "BUCKET_KEYS", 10)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_delta_refresh_equals_batch(spark, sf_small):
    streamed = jobs.stream_delta_refresh(spark, sf_small)
    batch = jobs.delta_refresh_accidents(spark, sf_small).select(*streamed.columns)
    assert _bag(streamed) == _bag(batch)


def test_stream_latest_state_equals_brute_force(spark, sf_small):
    got = {r["Accident_Index"]: r for r in jobs.stream_latest_accident_state(spark, sf_small).collect()}
    records = jobs.read_accident_records(spark, sf_small).where(F.col("Accident_Index").isNotNull()).collect()
    best = {}
    for r in records:
        k = r["Accident_Index"]
        if k not in best or (r["delivered_at"], r["file_name"], r["line_number"]) > (
            best[k]["delivered_at"], best[k]["file_name"], best[k]["line_number"]
        ):
            best[k] = r
    assert set(got) == set(best)
    for k, r in best.items():
        assert got[k]["delivered_at"] == r["delivered_at"]
        assert got[k]["Date_Of_Accident"] == r["Date_Of_Accident"]


def test_stream_counts_equal_batch(spark, sf_small):
    got = _bag(jobs.stream_accident_counts_by_district(spark, sf_small))
    records = jobs.read_accident_records(spark, sf_small)
    want = _bag(
        records.groupBy(
            F.date_from_unix_date(F.floor(F.unix_seconds("delivered_at") / 86400).cast("int")),
            "Local_Authority_District_Code",
        ).agg(F.count_distinct("Accident_Index"))
    )
    assert got == want


def test_replay_resumes_after_any_stop(spark, sf_small):
    """Stops fall before, between and after deliveries of one day again; each run goes on where the log ends."""
    feed = jobs.table(spark, sf_small, "feed_lines").where("file_name rlike '_2015070[1-4]_'").cache()
    once = Warehouse.fresh(spark)
    loads.delta_refresh_all(once, feed)
    every = loads.delivery_summary(feed)
    seen, again = set(), []
    for i, d in enumerate(every):
        if d.file_name in seen:
            again.append(i)
        seen.add(d.file_name)
    assert again, "the feed has a file that was delivered twice"
    wh = Warehouse.fresh(spark)
    applied = 0
    for stop in sorted({1, again[0], again[0] + 1}):
        loads.replay(wh, feed, stop_after=stop - applied)
        applied = stop
        assert loads.completed(wh) == {(d.micros, d.file_name) for d in every[:stop]}
    loads.replay(wh, feed)
    assert len(loads.completed(wh)) == len(every) == wh.table(loads.PROGRESS_TABLE).count()
    assert _bag(loads.entity_day_counts(wh)) == _bag(loads.entity_day_counts(once))


def test_large_deliveries_are_parsed_by_several_tasks(spark, sf_small, monkeypatch):
    feed = jobs.table(spark, sf_small, "feed_lines").where("file_name like 'vehicles_2015070%'")
    whole, dealt = Warehouse.fresh(spark), Warehouse.fresh(spark)
    loads.delta_refresh(whole, feed, "vehicles")
    monkeypatch.setattr(loads, "TASK_LINES", 5)
    loads.delta_refresh(dealt, feed, "vehicles")
    assert _bag(dealt.table("vehicles")) == _bag(whole.table("vehicles"))
    days = dealt.table("vehicles").select("IngestDay").distinct().count()
    assert len(dealt.table("vehicles").inputFiles()) > days


def test_runs_never_touch_a_day_twice():
    day = dt.date(2015, 7, 1)
    made = [loads.Delivery(i, f"f{i}", e, day, 1) for i, e in enumerate("abacb")]
    assert [[d.entity for d in run] for run in loads.independent_runs(made)] == [["a", "b"], ["a", "c", "b"]]


def test_streams_over_several_files_with_a_restart(spark, sf_small, tmp_path):
    """Two files, then a stop, then a third: the tables equal what all lines give at once."""
    feed = jobs.table(spark, sf_small, "feed_lines")
    split = feed.withColumn("third", F.pmod(F.xxhash64("file_name", "delivered_at"), F.lit(3)))
    path, wh, state = str(tmp_path / "feed"), Warehouse.fresh(spark), str(tmp_path / "state")
    starts = [feed_stream.start_delta_refresh, feed_stream.start_latest_state, feed_stream.start_counts_by_district]
    for parts in ((0, 1), (2,)):
        for part in parts:
            split.where(F.col("third") == part).drop("third").coalesce(1).write.mode("append").parquet(path)
        for start in starts:
            start(spark, path, wh, state, files_per_batch=1)
    records = feedmod.read_entity_records(feed, "accidents").where("Accident_Index is not null").collect()
    best: dict = {}
    for r in records:
        order = (r["delivered_at"], r["file_name"], r["line_number"])
        best[r["Accident_Index"]] = max(best.get(r["Accident_Index"], order), order)
    got = wh.table(feed_stream.LATEST_TABLE).select("Accident_Index", *loads.WINNER_ORDER).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == best and len(got) == len(best)
    once = Warehouse.fresh(spark)
    assert _bag(wh.table("accidents")) == _bag(loads.delta_refresh(once, feed, "accidents"))
    counts = wh.table(feed_stream.COUNTS_TABLE).select("delivery_day", "Local_Authority_District_Code", "accidents")
    assert _bag(counts) == _bag(jobs.stream_accident_counts_by_district(spark, sf_small))


def test_labels_survive_the_csv_report(spark, tmp_path):
    labels = ["Kelnor ", " x", 'a "b" c', "d, e", None]
    rows = spark.createDataFrame([(label, i) for i, label in enumerate(labels)], "label string, n bigint")
    sinks.write_single_csv(rows, str(tmp_path / "report"), ["n"])
    read = sinks.read_report_lines(spark, str(tmp_path / "report"), ["label STRING", "n BIGINT"])
    assert [r["label"] for r in read.orderBy("n").collect()] == labels


def test_lines_are_parsed_once_per_entity(spark, sf_small):
    plan = quality.validate_deliveries(jobs.table(spark, sf_small, "feed_lines"))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("from_csv") <= 6


def test_redelivered_days_leave_no_stale_curated_rows(spark, sf_small):
    """A day comes again shortened, then with headers only; curation equals a full rebuild each time."""
    names = ["accidents", "vehicles", "casualties", "feed_lines", "code_lists"]
    a, v, c, feed, lists = (jobs.table(spark, sf_small, n) for n in names)
    extracts, day = {"accidents": a, "vehicles": v, "casualties": c}, dt.date(2015, 7, 10)
    feed = feed.where("file_name like '%_20150710_%'")
    wh = Warehouse.fresh(spark)
    incremental.build(wh, extracts, lists)
    for lines in (feed, feed.where("line_number < 6"), feed.where("line_number = 1")):
        got = _bag(incremental.apply_day(wh, extracts, lines, lists, day))
        full = Warehouse.fresh(spark)
        loads.delta_refresh_all(full, lines)
        assert got == _bag(incremental.build(full, extracts, lists))


def test_upsert_is_idempotent_and_takes_latest(spark, sf_small):
    merged = jobs.upsert_accidents_from_feed(spark, sf_small)
    again = jobs.upsert_accidents_from_feed(spark, sf_small)
    assert _bag(merged) == _bag(again)
    feed_rows = merged.where(F.col("source") == "feed")
    assert feed_rows.count() == feed_rows.select("Accident_Index").distinct().count()
    delivered = feedmod.read_entity_records(jobs.table(spark, sf_small, "feed_lines"), "accidents")
    assert feed_rows.count() == delivered.where(F.col("Accident_Index").isNotNull()).select("Accident_Index").distinct().count()


def test_incremental_curation_equals_full_rebuild(spark, sf_small):
    from roadfacts.plans import curate

    day = dt.date(2015, 7, 10)
    got = _bag(jobs.incremental_curate_changed_accidents(spark, sf_small, day))
    a, v, c, feed, lists = (jobs.table(spark, sf_small, n) for n in
                            ["accidents", "vehicles", "casualties", "feed_lines", "code_lists"])
    day_feed = feed.where(feedmod.file_day_text(F.col("file_name")) == "20150710")
    parts = {}
    for name, extract in [("accidents", a), ("vehicles", v), ("casualties", c)]:
        cols = extract.columns
        parts[name] = extract.unionByName(feedmod.day_records(day_feed, name).select(*cols))
    want = _bag(curate.curated_fact(parts["accidents"], parts["vehicles"], parts["casualties"], lists))
    assert got == want
