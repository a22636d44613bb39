"""Resends and stays, compared with plain loops over made-up rows."""

import random
from datetime import datetime, timedelta

from strata.operators.dedup import without_repeats
from strata.operators.scd import neighbour

START = datetime(2024, 1, 1)


def made_up(n=600):
    """Few different values and times out of order, so that many rows repeat others at the edge of the span."""
    rnd = random.Random(3)
    return [(i, START + timedelta(hours=rnd.choice([i // 4, i // 4 + 7, i // 5])), rnd.choice(["a", "b", None]), rnd.choice(["x", "X"])) for i in range(n)]


def test_repeats_within_a_span(spark):
    rows = made_up()
    expected = {r[0] for r in rows if not any(
        e[0] < r[0] and e[2:] == r[2:] and timedelta(0) <= r[1] - e[1] <= timedelta(hours=5) for e in rows)}
    df = spark.createDataFrame(rows, "n long, at timestamp, k string, v string")
    got = without_repeats(df, "at", "n", 5 * 3600)
    assert got.columns == df.columns
    assert sorted(r.n for r in got.collect()) == sorted(expected) and 0 < len(expected) < len(rows)


def test_previous_row_by_number_across_buckets(spark):
    df = spark.createDataFrame([(i * 3, "hot" if i % 4 else "cold", i) for i in range(200)], "n long, k string, v long")
    got = {r.n: r.before and r.before.v for r in neighbour(df, ["k"], "n", ["v"], "before", 20).collect()}
    last = {}
    for i in range(200):
        k = "hot" if i % 4 else "cold"
        assert got[i * 3] == last.get(k)
        last[k] = i
