"""Analyses of places, conditions and versions against plain Python, on accidents made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from roadfacts.plans import arrivals, cluster_sites, conditions, districts, history, hot_spots, proximity
from roadfacts.plans.reports import DISTRICT_LIST
from roadfacts.sources.schemas import ACCIDENTS, with_ingest

NAMES = ACCIDENTS.fieldNames()


def accidents(spark, rows, schema=ACCIDENTS):
    """A table in which columns that a row doesn't mention are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def scattered(seed: int, n: int, span: int, days: int = 30) -> list[dict]:
    """Accidents all over a square, some indexes and whole rows repeated, some places and times unusable."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        day = dt.date(2014, 1, 1) + dt.timedelta(rng.randrange(days))
        rows.append(
            {
                "Accident_Index": f"a{rng.randrange(n)}",
                "Location_Easting_OSGR": rng.choice([f" {rng.randrange(-span, span)}"] * 20 + [None, "x"]),
                "Location_Northing_OSGR": str(rng.randrange(-span, span)),
                "Date_Of_Accident": rng.choice([day.strftime("%d/%m/%Y")] * 20 + ["2014-01-01"]),
                "Time_Of_Accident": f"{rng.randrange(24):02d}:{rng.randrange(60):02d}",
                "Accident_Severity_Code": rng.choice(["1", " 01", "2", "3", "3", "X", None]),
                "First_Road_Class_Code": rng.choice([3, 4, -1, None]),
                "First_Road_Number": rng.choice(["0", "7", "112", None]),
                "Speed_limit": rng.choice([30, 60]),
                "Number_of_Vehicles": rng.choice([1, 2, 3]),
                "Light_Conditions_Code": rng.choice([1, 4]),
            }
        )
    return rows + rows[: n // 10]


def place(row):
    try:
        return int(row["Location_Easting_OSGR"]), int(row["Location_Northing_OSGR"])
    except (TypeError, ValueError):
        return None


def moment(row):
    try:
        return dt.datetime.strptime(f"{row['Date_Of_Accident']} {row['Time_Of_Accident']}", "%d/%m/%Y %H:%M")
    except ValueError:
        return None


def severity(row) -> int:
    text = (row["Accident_Severity_Code"] or "").strip()
    return int(text) if text.isdigit() else 0


def test_hot_spots_equal_direct_sums(spark):
    rows = scattered(1, 400, 5000)
    cells = defaultdict(set)
    for r in rows:
        if place(r):
            cells[tuple(v // 1000 for v in place(r))].add(r["Accident_Index"])
    counts = {c: len(v) for c, v in cells.items()}
    n, mean, spread = len(counts), np.mean(list(counts.values())), np.std(list(counts.values()))
    expected = {}
    for x, y in counts:
        near = [counts[x + i, y + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (x + i, y + j) in counts]
        w = len(near)
        z = (sum(near) - w * mean) / (spread * math.sqrt((n * w - w * w) / (n - 1)))
        expected[x * 1000, y * 1000] = (counts[x, y], sum(near), pytest.approx(z))
    assert {tuple(r[:2]): tuple(r[2:]) for r in hot_spots.hot_spots(accidents(spark, rows)).collect()} == expected


def test_hot_spots_without_spread_have_no_score(spark):
    rows = [{"Accident_Index": i, "Location_Easting_OSGR": e, "Location_Northing_OSGR": "0"} for i, e in (("a", "0"), ("b", "9000"))]
    assert [r["Z_Score"] for r in hot_spots.hot_spots(accidents(spark, rows)).collect()] == [None, None]
    assert hot_spots.hot_spots(accidents(spark, [])).count() == 0


def test_accidents_reported_twice(spark):
    rows = scattered(2, 250, 4000, days=8)
    everyone = {r["Accident_Index"] for r in rows}
    share = {(f, v): len({r["Accident_Index"] for r in rows if r.get(f) == v}) / len(everyone) for f in proximity.EVIDENCE for v in {r.get(f) for r in rows}}
    expected = {}
    usable = [(r, place(r), moment(r)) for r in rows if place(r) and moment(r)]
    for (a, p, t), (b, q, u) in combinations(usable, 2):
        metres, minutes = math.dist(p, q), abs((t - u).total_seconds()) / 60
        if a["Accident_Index"] == b["Accident_Index"] or metres > 2000 or minutes > 1440:
            continue
        agree = [f for f in proximity.EVIDENCE if a.get(f) == b.get(f) and a.get(f) not in (None, -1)]
        found = sum(-math.log2(share[f, a[f]]) for f in agree), -metres, -minutes
        pair = tuple(sorted([a["Accident_Index"], b["Accident_Index"]]))
        expected[pair] = tuple(map(max, found, expected.get(pair, found)))
    expected = {p: (s, -m, -t) for p, (s, m, t) in expected.items() if s >= 3}
    got = proximity.reported_twice(accidents(spark, rows), least_score=3).collect()
    assert len(got) == len(expected) > 10
    for r in got:
        assert tuple(r[2:]) == pytest.approx(expected[tuple(r[:2])])


def test_rows_reach_into_few_cells(spark):
    rows = spark.range(4000).selectExpr("struct(id * 7919 % 100000 as x, id * 104729 % 100000 as y) as b")
    copies = proximity._in_reach(rows, {"x": 300, "y": 300}, {"x": (100, 100), "y": (100, 100)})
    assert 4000 < copies.count() < 3 * 4000
    rims = spark.range(4000).selectExpr("id * 7919 % 100000 as last", "id * 104729 % 100000 as line")
    assert 4000 < cluster_sites._in_reach(rims, 50).count() < 2 * 4000


def test_first_circle_shrinks_where_accidents_lie_closer(spark):
    rows = [spark.range(n).selectExpr("id * 7919 % 99991 as x", "id * 104729 % 99991 as y") for n in (2000, 32_000)]
    sparse, dense = (proximity.first_radius(r, 5) for r in rows)
    assert sparse == pytest.approx(4 * dense, rel=0.1)
    assert proximity.first_radius(rows[0].limit(0), 5) == 1


def test_nearest_earlier_accidents(spark):
    rows = scattered(3, 160, 40_000) + scattered(4, 60, 400)
    usable = [(r, place(r), moment(r)) for r in rows if place(r) and moment(r)]
    nearest = defaultdict(dict)
    for a, p, t in usable:
        for b, q, u in usable:
            if severity(a) == 1 and a["Accident_Index"] != b["Accident_Index"] and u < t:
                known = nearest[a["Accident_Index"]]
                known[b["Accident_Index"]] = min(math.dist(p, q), known.get(b["Accident_Index"], math.inf))
    expected = {
        (index, rank, other, metres)
        for index, known in nearest.items()
        for rank, (metres, other) in enumerate(sorted((m, o) for o, m in known.items())[:5], 1)
    }
    found = {tuple(r) for r in proximity.earlier_nearby(accidents(spark, rows), radius=100).collect()}
    assert {r[:3] for r in found} == {r[:3] for r in expected}
    assert sorted(r[3] for r in found) == pytest.approx(sorted(r[3] for r in expected))
    assert proximity.earlier_nearby(accidents(spark, [])).count() == 0


def test_values_are_counted_once_per_accident_without_a_row_for_each(spark):
    fields = ", ".join(f"{c} int" for c in conditions.CONDITIONS)
    rows = [("a", [(3, *[None] * 7), (3, 6, *[None] * 6)]), ("b", [(3, *[None] * 7)])]
    counts = conditions.value_counts(spark.createDataFrame(rows, f"Accident_Index string, versions array<struct<{fields}>>"))
    assert {tuple(r) for r in counts.collect()} == {("First_Road_Class_Code", 3, 2), ("Road_Type_Code", 6, 1)}
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(name" in plan and "hashpartitioning(Accident_Index" not in plan


def test_combinations_that_raise_severity(spark):
    rows = scattered(5, 300, 10)
    for i, r in enumerate(rows):  # dark fast roads are the worst, and narrow ones among them worse still
        dark = r["Speed_limit"] == 60 and r["Light_Conditions_Code"] == 4
        r["Accident_Severity_Code"] = "2" if dark and (i % 3 or r["First_Road_Class_Code"] == 4) else " 3" if i % 4 else "1"
    everyone = {r["Accident_Index"] for r in rows}
    have, serious = defaultdict(set), defaultdict(set)
    for r in rows:
        held = [(c, r[c]) for c in conditions.CONDITIONS if r.get(c) not in (None, -1)]
        for size in range(len(held) + 1):
            for parts in combinations(held, size):
                have[parts].add(r["Accident_Index"])
                if severity(r) in (1, 2):
                    serious[parts].add(r["Accident_Index"])
    share = {p: len(serious[p]) / len(have[p]) for p in have}
    expected = {
        ", ".join(f"{c}={v}" for c, v in p): (len(have[p]), len(serious[p]), share[p], pytest.approx(share[p] / share[()]))
        for p in have
        if p and 100 * len(have[p]) >= 5 * len(everyone)
        and all(share[p] > share[q] for size in range(len(p)) for q in combinations(p, size))
    }
    found = conditions.raising_combinations(accidents(spark, rows), least_percent=5).collect()
    assert len(expected) > 3 and {r[0]: tuple(r[1:]) for r in found} == expected
    assert conditions.raising_combinations(accidents(spark, [])).count() == 0


def test_odds_are_those_of_the_best_likelihood(spark):
    """At the optimum, what is observed less what is expected of each value equals its effect."""
    rows = scattered(6, 500, 10)
    table = accidents(spark, rows)
    found = {(r["factor"], r["value"]): r for r in conditions.severity_odds(table).collect()}
    effect = {k: math.log(r["Odds_Ratio"]) for k, r in found.items()}
    seen = [r for r in {tuple(r.get(c) for c in NAMES): r for r in rows}.values() if severity(r) in (1, 2, 3)]
    own = [[(c, r.get(c)) for c in conditions.CONDITIONS] for r in seen]
    bad = np.array([severity(r) < 3 for r in seen])
    odds = np.array([sum(effect[k] for k in keys) for keys in own])
    low, high = -20.0, 20.0
    for _ in range(200):  # the constant makes expected and observed numbers equal
        middle = (low + high) / 2
        low, high = (middle, high) if (1 / (1 + np.exp(-odds - middle))).sum() < bad.sum() else (low, middle)
    rest = bad - 1 / (1 + np.exp(-odds - low))
    for key, row in found.items():
        mine = np.array([key in keys for keys in own])
        assert (row["Observations"], row["Serious"]) == (mine.sum(), bad[mine].sum())
        assert rest[mine].sum() == pytest.approx(effect[key], abs=1e-6)
    one_kind = accidents(spark, [r for r in rows if severity(r) == 3])
    assert {r["Odds_Ratio"] for r in conditions.severity_odds(one_kind).collect()} == {1.0}


def test_recovered_districts(spark):
    lists = [(DISTRICT_LIST, 1, "North"), (DISTRICT_LIST, 2, "South"), (DISTRICT_LIST, 3, None), ("other.csv", 9, "x")]
    codes = spark.createDataFrame(lists, "file_name string, Type_Code short, Type string")
    rows = [("a", "L1", 2), ("b", "L1", 1), ("b", "L1", 1), ("c", "L2", 1), ("d", "L2", 1), ("e", "L2", 2), ("f", "L3", 3)]
    lost = [("g", "L1", None), ("h", "L2", 9), ("h", "L2", 9), ("i", None, None), ("j", "L3", None), ("k", "L4", 3)]
    table = accidents(spark, [dict(zip(["Accident_Index", districts.AREA, districts.CODE], r)) for r in rows + lost])
    found = districts.with_recovered_districts(table, codes)
    got = Counter((r["Accident_Index"], r[districts.RECOVERED]) for r in found.where("recovered").collect())
    assert got == Counter([("f", None), ("g", 1), ("h", 1), ("h", 1), ("i", None), ("j", None), ("k", None)])
    filled = districts.filled(found)
    assert filled.columns == table.columns
    after = Counter((r["Accident_Index"], r[districts.CODE]) for r in filled.collect())
    assert after == Counter([(i, {"g": 1, "h": 1}.get(i, c)) for i, _, c in rows + lost])


def test_version_history_follows_each_delivery(spark):
    rng = random.Random(7)
    extract = [(f"a{i % 6}", rng.choice("123")) for i in range(10)]
    times = [dt.datetime(2015, 7, d, 3) for d in range(1, 7)]
    feed = []
    for t in times:
        for line in range(2, 9):
            feed.append(("accidents_20150701_A.csv", t, line, f"a{rng.randrange(8)},,,,,,{rng.choice('12')}"))
    table = accidents(spark, [{"Accident_Index": i, "Accident_Severity_Code": s} for i, s in extract])
    lines = spark.createDataFrame(feed, "file_name string, delivered_at timestamp, line_number int, line string")
    periods, holds = [], {(i, s): None for i, s in extract}
    for t in times:
        last = {r[3].split(",")[0]: r[3][-1] for r in feed if r[1] == t}
        for index, code in last.items():
            for row in [r for r in holds if r[0] == index and r[1] != code]:
                periods.append((*row, holds.pop(row), t))
            holds.setdefault((index, code), t)
    periods += [(*row, start, None) for row, start in holds.items()]
    found = history.version_history(table, lines).select("Accident_Index", "Accident_Severity_Code", "valid_from", "valid_to")
    assert Counter(map(tuple, found.collect())) == Counter(periods)


def delivered(spark, rows):
    """Stored accident rows: index, ingest day of July 2015, date text, speed limit."""
    stamp = {"IngestYear": "2015", "IngestMonth": "07"}
    return accidents(
        spark,
        [{"Accident_Index": i, "Date_Of_Accident": date, "Speed_limit": s, "IngestDay": f"{day:02d}", **stamp} for i, day, date, s in rows],
        with_ingest(ACCIDENTS),
    )


def test_codes_compared_with_the_extract(spark):
    extract = accidents(spark, [{"Speed_limit": s} for s in (30, 30, 60, None)])
    stored = delivered(spark, [("a", 1, None, 30), ("b", 1, None, 70), ("c", 1, None, 70), ("d", 1, None, None), ("e", 2, None, 30)])
    rows = arrivals.codes_against_extract(stored, extract).where("column_name = 'Speed_limit'").orderBy("ingest_day").collect()
    # Shares of 30, 60, 70 and NULL: 1/4, 0, 1/2, 1/4 against 1/2, 1/4, 0, 1/4.
    assert [tuple(r)[2:] for r in rows] == [(4, 1, 2, 0.5), (1, 0, 0, 0.5)]
    alone = arrivals.codes_against_extract(stored, extract.limit(0)).collect()
    assert {r["distance"] for r in alone} == {None} and len(alone) == 2 * len(arrivals.CODE_COLUMNS)


def test_estimate_of_recent_accidents(spark):
    rng = random.Random(8)
    rows = []
    for i in range(150):
        day = rng.randrange(1, 13)
        for late in {0, rng.randrange(0, 4), rng.randrange(0, 8)} - ({0} if i % 3 else set()):
            if day + late <= 12:
                rows.append((f"a{i}", day + late, f"{day:02d}/07/2015", 30))
    rows += [("early", 3, "30/06/2015", 30), ("late", 3, "05/07/2015", 30), ("none", 3, "31/02/2015", 30), (None, 3, "01/07/2015", 30)]
    rows += [("a0", 1, "02/01/2015", 1)] if not any(r[0] == "a0" and r[1] == 1 for r in rows) else []
    first, last = min(r[1] for r in rows), max(r[1] for r in rows)
    arrived = {}
    for index, day, date, _ in rows:
        if index and date[:2] != "31":
            happened = dt.datetime.strptime(date, "%d/%m/%Y").timetuple().tm_yday - 181
            arrived[index] = min(arrived.get(index, (99, 0)), (day, happened))
        elif index:
            arrived[index] = min(arrived.get(index, (99, 0)), (day, -999))
    known = [(happened, day - happened) for day, happened in arrived.values() if first <= happened <= day]

    def count(x, d):
        return sum(1 for happened, late in known if happened == x and late <= d)

    expected, span = [], last - first
    for a in range(first, last + 1):
        share = 1.0
        for d in range(last - a + 1, span + 1):
            now, before = (sum(count(x, e) for x in range(first, last - d + 1)) for e in (d, d - 1))
            share *= before / now if now else 1.0
        expected.append((count(a, last - a), share))
    usual = sum(r for r, _ in expected) / sum(s for _, s in expected)
    got = arrivals.recent_estimate(delivered(spark, rows)).orderBy("accident_day").collect()
    assert [tuple(r)[1:] for r in got] == [pytest.approx((r, s, r + (1 - s) * usual)) for r, s in expected]
    assert got[0]["accident_day"] == dt.date(2015, 7, first)
    assert arrivals.recent_estimate(delivered(spark, [])).count() == 0
