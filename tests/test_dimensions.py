import datetime as dt
import random

from pyspark.sql import functions as F

from strata.operators.dedup import first_seen_per_key, latest_per_key
from strata.operators.scd import apply_scd1, apply_scd2, build_scd2

DAY0 = dt.datetime(2024, 1, 1)


def day(n: int) -> dt.datetime:
    return DAY0 + dt.timedelta(days=n)


SCHEMA = "k string, t timestamp, city string, amount int, seq long"
BATCH0 = [("A", day(1), "Oslo", 10, 1), ("A", day(3), "Oslo", 30, 2), ("A", day(5), None, 50, 3)]
BATCH1 = [("A", day(2), "Rome", 20, 4)]


def versions(df):
    return sorted(
        ((r.city, r.amount, r.effective_start_date, r.effective_end_date, r.is_current)
         for r in df.collect()), key=repr)


def test_type2_late_change_splits_a_version(spark):
    b0 = spark.createDataFrame(BATCH0, SCHEMA)
    b1 = spark.createDataFrame(BATCH1, SCHEMA)
    log, hist = apply_scd2(b0, ["k"], "t", ["city"], tiebreak=["seq"], bucket_seconds=86_400)
    assert versions(hist) == sorted([("Oslo", 30, day(1), day(5), False), (None, 50, day(5), None, True)],
                                    key=repr)
    log, hist = apply_scd2(b1, ["k"], "t", ["city"], log=log, history=hist, tiebreak=["seq"],
                           bucket_seconds=86_400)
    expected = sorted([
        ("Oslo", 10, day(1), day(2), False), ("Rome", 20, day(2), day(3), False),
        ("Oslo", 30, day(3), day(5), False), (None, 50, day(5), None, True),
    ], key=repr)
    assert versions(hist) == expected
    # Replaying a batch changes nothing.
    log, hist = apply_scd2(b0, ["k"], "t", ["city"], log=log, history=hist, tiebreak=["seq"])
    assert versions(hist) == expected


def test_type1_keeps_greatest_sequence_with_nulls(spark):
    b0 = spark.createDataFrame(BATCH0, SCHEMA)
    b1 = spark.createDataFrame(BATCH1, SCHEMA)
    t = apply_scd1(b0, ["k"], ["t", "seq"])
    t = apply_scd1(b1, ["k"], ["t", "seq"], target=t)
    assert [(r.city, r.amount) for r in t.collect()] == [(None, 50)]
    t = apply_scd1(b1, ["k"], ["t", "seq"], target=t)
    assert [(r.city, r.amount) for r in t.collect()] == [(None, 50)]


def brute_force_history(rows):
    """Versions computed one key at a time in plain Python."""
    out = []
    by_key = {}
    for k, t, city, amount, seq in rows:
        cur = by_key.setdefault(k, {})
        if t not in cur or cur[t][2] < seq:
            cur[t] = (city, amount, seq)
    for k, changes in by_key.items():
        ordered = sorted(changes.items())
        vers = []
        for t, (city, amount, _) in ordered:
            if vers and vers[-1]["city"] == city:
                vers[-1]["amount"] = amount
            else:
                vers.append({"city": city, "amount": amount, "start": t})
        for i, v in enumerate(vers):
            end = vers[i + 1]["start"] if i + 1 < len(vers) else None
            out.append((k, v["city"], v["amount"], v["start"], end, end is None))
    return sorted(out, key=repr)


def test_type2_matches_brute_force_across_buckets(spark):
    rng = random.Random(7)
    rows = []
    seq = 0
    # One hot key with most rows, several small keys, repeated times and NULL values.
    for k, n in (("hot", 400), ("a", 5), ("b", 1), ("c", 30)):
        for _ in range(n):
            seq += 1
            t = DAY0 + dt.timedelta(hours=rng.randrange(0, 24 * 40))
            rows.append((k, t, rng.choice(["Oslo", "Rome", None]), rng.randrange(100), seq))
    df = spark.createDataFrame(rows, SCHEMA)
    # Small buckets force the edge carry between buckets to be exercised.
    hist = build_scd2(df, ["k"], "t", ["city"], tiebreak=["seq"], bucket_seconds=3 * 3600)
    got = sorted(((r.k, r.city, r.amount, r.effective_start_date, r.effective_end_date, r.is_current)
                  for r in hist.collect()), key=repr)
    assert got == brute_force_history(rows)
    # Exactly one open version per key and no overlaps.
    assert hist.filter("is_current").groupBy("k").count().filter("count <> 1").count() == 0


def test_type2_batches_equal_all_at_once(spark):
    rng = random.Random(3)
    rows = [("k%d" % rng.randrange(5), DAY0 + dt.timedelta(hours=rng.randrange(500)),
             rng.choice(["x", "y"]), i, i) for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    whole = build_scd2(df, ["k"], "t", ["city"], tiebreak=["seq"], bucket_seconds=7200)
    log = hist = None
    for part in range(3):
        batch = df.filter(F.col("seq") % 3 == part)
        log, hist = apply_scd2(batch, ["k"], "t", ["city"], log=log, history=hist, tiebreak=["seq"],
                               bucket_seconds=7200)
    assert sorted(map(tuple, hist.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_latest_and_first_per_key_with_null_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), (None, 2), (None, 5), ("b", 4)], "k string, s int")
    assert sorted(map(tuple, latest_per_key(df, ["k"], ["s"]).collect()), key=repr) == \
        sorted([("a", 3), (None, 5), ("b", 4)], key=repr)
    assert sorted(map(tuple, first_seen_per_key(df, ["k"], ["s"]).collect()), key=repr) == \
        sorted([("a", 1), (None, 2), ("b", 4)], key=repr)


def test_snapshots_build_versions(spark):
    from pyspark.sql import functions as F

    from strata.operators.scd import apply_snapshot

    # Made-up snapshots for the test: a change to NULL, a missing key, a key that returns unchanged, a new key.
    snapshots = [[("a", "x"), ("b", None)], [("a", None), ("c", "y")], [("a", None), ("b", None), ("c", "z")], [("a", None), ("b", None), ("c", "z")]]
    history, want = None, {}
    for day, rows in enumerate(snapshots, 1):
        at = F.lit(f"2024-01-0{day} 00:00:00").cast("timestamp")
        history = apply_snapshot(spark.createDataFrame(rows, "k string, city string"), ["k"], ["city"], at, history)
        for k, city in rows:
            versions = want.setdefault(k, [])
            if not versions or versions[-1][0] != city:
                if versions:
                    versions[-1][2] = day
                versions.append([city, day, None])
    got = sorted((r.k, r.effective_start_date.day, r.city, r.effective_end_date and r.effective_end_date.day, r.is_current) for r in history.collect())
    assert got == sorted((k, start, city, end, end is None) for k, vs in want.items() for city, start, end in vs)


def test_same_changes_again_leave_the_log_as_it_is(spark):
    batch = spark.createDataFrame([("a", "2024-01-01 00:00:00", 1, "x"), ("b", "2024-01-02 00:00:00", 2, None)], "k string, t string, seq int, city string").selectExpr(
        "k", "CAST(t AS timestamp) AS t", "seq", "city")
    log, history = apply_scd2(batch, ["k"], "t", ["city"], tiebreak=["seq"])
    again, same = apply_scd2(batch, ["k"], "t", ["city"], log, history, tiebreak=["seq"])
    assert again.count() == log.count() == 2
    assert same.exceptAll(history).isEmpty() and history.exceptAll(same).isEmpty()
