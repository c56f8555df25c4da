"""Facts stored by accident index, and distinct counts from daily summaries."""

from __future__ import annotations

import datetime as dt
import io
import random
from collections import defaultdict
from contextlib import redirect_stdout

import pytest

from roadfacts import jobs
from roadfacts.operators.lookups import CodeLists
from roadfacts.plans import facts_by_index, period_counts
from roadfacts.sources.schemas import ACCIDENTS, CODE_LIST
from roadfacts.warehouse.tables import Warehouse, session_setting
from tests.compare import differences, multiset


def _extracts(spark, folder):
    return {e: jobs.table(spark, folder, e) for e in ("accidents", "vehicles", "casualties")}


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_facts_by_index_give_the_curated_fact(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert differences(jobs.curate_facts_stored_by_index(spark, folder), folder, jobs.curate.CURATED_FACT_SQL) is None


def test_every_row_is_stored_once_and_frequent_indexes_lie_beside(spark, sf_small):
    wh, extracts = Warehouse.fresh(spark), _extracts(spark, sf_small)
    # Made up for this test: many vehicles without an index.
    extracts["vehicles"] = extracts["vehicles"].unionByName(
        extracts["vehicles"].limit(50).selectExpr("CAST(NULL AS STRING) AS Accident_Index", "* EXCEPT (Accident_Index)")
    )
    facts_by_index.store(wh, extracts, buckets=8)
    for entity, rows in extracts.items():
        bucketed, beside = (wh.table(f"{entity}_{part}") for part in (facts_by_index.BUCKETED, facts_by_index.BESIDE))
        assert multiset(bucketed.unionByName(beside).collect()) == multiset(rows.collect())
    beside = {r["Accident_Index"] for r in wh.table("vehicles_beside").select("Accident_Index").distinct().collect()}
    assert beside == {None, "000000ZZ000000"}


def test_joins_of_bucketed_facts_shuffle_nothing(spark, sf_small):
    wh = Warehouse.fresh(spark)
    facts_by_index.store(wh, _extracts(spark, sf_small), buckets=4)
    lists = CodeLists(jobs.table(spark, sf_small, "code_lists"))
    plans = {}
    # Nothing is broadcast by itself, as with large tables.
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), session_setting(spark, *facts_by_index.JOIN_IN_BUCKETS):
        for part in (facts_by_index.BUCKETED, facts_by_index.BESIDE):
            out = io.StringIO()
            with redirect_stdout(out):
                facts_by_index.curated_part(wh, part, lists).explain()
            plans[part] = out.getvalue()
    bucketed = plans[facts_by_index.BUCKETED]
    assert bucketed.count("SortMergeJoin") == 2 and "hashpartitioning" not in bucketed
    assert "hashpartitioning" in plans[facts_by_index.BESIDE]


def _made_up(spark, seed: int, n: int):
    """Accidents invented for this test; indexes repeat under other dates, districts and severities."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        day = dt.date(2013, 12, 1) + dt.timedelta(rng.randrange(500))
        rows.append(
            {
                "Accident_Index": rng.choice([f"a{rng.randrange(n)}"] * 9 + [None]),
                "Date_Of_Accident": rng.choice([day.strftime("%d/%m/%Y")] * 9 + ["31/02/2014", None]),
                "Accident_Severity_Code": rng.choice(["1", " 01", "3", "X", None]),
                "Local_Authority_District_Code": rng.choice([1, 2, 3, None]),
            }
        )
    return rows, spark.createDataFrame([tuple(r.get(c) for c in ACCIDENTS.fieldNames()) for r in rows], ACCIDENTS)


def test_merged_summaries_count_each_accident_once(spark):
    first, first_rows = _made_up(spark, 1, 300)
    second, second_rows = _made_up(spark, 2, 200)
    labels = {1: "North", 2: "South", 3: "South"}
    lists = spark.createDataFrame(
        [("Local_Authority_District_Code.csv", k, v) for k, v in labels.items()], f"file_name string, {_columns(CODE_LIST)}"
    )
    wh = Warehouse.fresh(spark)
    for rows in (first_rows, second_rows, second_rows):
        summaries = period_counts.add_summaries(wh, rows)
    periods = period_counts.years_and_winters(dt.date(2013, 12, 1), dt.date(2015, 4, 14))
    assert [p[0] for p in periods] == ["2013", "2014", "2015", "winter 2013/14", "winter 2014/15"]

    everyone, fatal = defaultdict(set), defaultdict(set)
    for r in first + second:
        if r["Accident_Index"] is None or r["Date_Of_Accident"] in ("31/02/2014", None):
            continue
        day = dt.datetime.strptime(r["Date_Of_Accident"], "%d/%m/%Y").date()
        for name, start, end in periods:
            if start <= day <= end:
                key = name, labels.get(r["Local_Authority_District_Code"])
                everyone[key].add(r["Accident_Index"])
                if r["Accident_Severity_Code"] in ("1", " 01"):
                    fatal[key].add(r["Accident_Index"])
    found = period_counts.distinct_in_periods(summaries, periods, lists).collect()
    assert {tuple(r) for r in found} == {(*k, len(v), len(fatal[k])) for k, v in everyone.items()}


def _columns(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def test_no_accidents_give_no_periods(spark):
    empty = spark.createDataFrame([], ACCIDENTS)
    lists = spark.createDataFrame([], f"file_name string, {_columns(CODE_LIST)}")
    summaries = period_counts.add_summaries(Warehouse.fresh(spark), empty)
    period = ("2014", dt.date(2014, 1, 1), dt.date(2014, 12, 31))
    assert period_counts.distinct_in_periods(summaries, [period], lists).collect() == []


def test_yearly_counts_are_near_those_of_the_exact_report(spark, sf_small):
    """The exact report takes years from the text of a date, so only the extract's real dates can be compared."""
    counted = jobs.distinct_accidents_by_period(spark, sf_small).where("period = '2010'").collect()
    exact = {r["LocalAuthority"]: r["Accidents_2010"] for r in jobs.accidents_by_area(spark, sf_small).collect()}
    assert counted
    assert all(abs(r["Accidents"] - exact[r["LocalAuthority"]]) <= 2 + 0.1 * exact[r["LocalAuthority"]] for r in counted)
