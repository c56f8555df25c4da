"""Property: the flag-then-count distinct counts equal a brute-force count."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadfacts.operators.measures import distinct_counts, rename_groups

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["g1", "g2", "g3", None]),
        st.sampled_from(["k1", "k2", "k3", "k4", None]),
        st.sampled_from(["2013", "2014", None]),
        st.booleans(),
    ),
    min_size=0,
    max_size=40,
)


def brute(rows):
    def keys(mine, pred):
        return len({r[1] for r in mine if r[1] is not None and pred(r)})

    out = {}
    for g in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == g]
        out[g] = (
            keys(mine, lambda r: True),
            keys(mine, lambda r: r[3]),
            keys(mine, lambda r: r[2] == "2014"),
            keys(mine, lambda r: r[2] == "2014" and r[3]),
        )
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_distinct_counts_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows + rows[:3], "g string, k string, y string, f boolean")
    out = rename_groups(
        distinct_counts(
            df,
            ["g"],
            "k",
            {"all": None, "flagged": F.col("f"), "y2014": F.col("y") == "2014",
             "flagged2014": (F.col("y") == "2014") & F.col("f")},
        ),
        ["g"],
    ).collect()
    got = {r["g"]: (r["all"], r["flagged"], r["y2014"], r["flagged2014"]) for r in out}
    assert got == brute(rows)
    assert all(v[2] <= v[0] and v[3] <= v[1] for v in got.values())
