import os

import pytest

from pyspark.sql import functions as F

from strata.operators.change_feed import CHANGE_TYPE, apply_feed, snapshot_diff
from strata.plans import history, maintenance
from strata.sinks import layout
from tests.conftest import data_dir


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_change_feed_round_trip_on_exports(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    snaps = history.snapshots(spark, folder)
    dates = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    feed = history.snapshot_change_feed(spark, folder)
    cols = list(history.SNAPSHOT_COLUMNS)
    for old_d, new_d in zip(dates, dates[1:]):
        old = snaps.filter(F.col("snapshot_date") == old_d).select(*cols)
        new = snaps.filter(F.col("snapshot_date") == new_d).select(*cols)
        part = feed.filter(F.col("to_date") == new_d).drop("to_date")
        assert _sorted(apply_feed(old, part, ["customer_id"])) == _sorted(new)
        # Same feed as a direct diff of the pair.
        assert _sorted(part) == _sorted(snapshot_diff(old, new, ["customer_id"]))


def test_change_feed_kinds(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "k string, v int")
    new = spark.createDataFrame([("a", 1), ("b", 3), ("c", None), ("d", 4)], "k string, v int")
    got = _sorted(snapshot_diff(old, new, ["k"]).select("k", "v", CHANGE_TYPE))
    assert got == sorted([("b", 2, "update_preimage"), ("b", 3, "update_postimage"),
                          ("d", 4, "insert")], key=repr)
    gone = _sorted(snapshot_diff(new, old, ["k"]).filter(F.col(CHANGE_TYPE) == "delete").select("k"))
    assert gone == [("d",)]


def test_layout_jobs_keep_every_row(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    bronze = maintenance._bronze(spark, folder).drop("ingestion_timestamp")
    expected = _sorted(bronze)
    for job in (maintenance.partitioned_write, maintenance.clustered_write, maintenance.zorder_write,
                maintenance.sized_write, maintenance.compact_table):
        got = job(spark, folder).drop("ingestion_timestamp").select(*bronze.columns)
        assert _sorted(got) == expected, job.__name__


def test_zorder_groups_close_rows(spark):
    df = spark.range(0, 4096).select((F.col("id") % 64).alias("x"), (F.col("id") / 64).cast("int").alias("y"))
    z = layout.zordered(df, ["x", "y"], partitions=16)
    spans = z.groupBy(F.spark_partition_id().alias("p")).agg(
        (F.max("x") - F.min("x")).alias("dx"), (F.max("y") - F.min("y")).alias("dy")).collect()
    # Each file covers a small box instead of a full stripe of one column.
    assert all(r.dx < 63 or r.dy < 63 for r in spans)
    assert sum(r.dx + r.dy for r in spans) / len(spans) < 63


def test_csv_round_trip(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    src = spark.read.parquet(f"{folder}/sales_records.parquet")
    got = maintenance.csv_write(spark, folder)
    assert src.exceptAll(got).isEmpty() and got.exceptAll(src).isEmpty()


def test_stored_table_replaces_only_its_own(spark):
    from strata.session import run_folder
    from strata.sinks.layout import materialize_table

    folder = run_folder(spark, "test-table")
    for k in (1, 2):
        got = materialize_table(spark, spark.range(k), "own_table", f"{folder}/{k}", "it's \\ here", {"quality": "gold"})
        assert got.count() == k
    told = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES own_table").collect()}
    assert told["quality"] == "gold" and spark.catalog.getTable("own_table").description == "it's \\ here"
    spark.sql(f"CREATE TABLE not_ours USING parquet LOCATION '{folder}/1'")
    with pytest.raises(ValueError, match="not made"):
        materialize_table(spark, spark.range(1), "not_ours", f"{folder}/3")
    assert spark.table("not_ours").count() == 1
    spark.sql("DROP TABLE own_table")
    spark.sql("DROP TABLE not_ours")


def test_a_version_number_is_given_out_once(spark):
    from strata.session import run_folder
    from strata.sinks.store import TableStore

    root = run_folder(spark, "test-numbers")
    TableStore.create(spark, root).next_version("t")  # an interrupted run publishes nothing
    assert TableStore(spark, root).next_version("t") == 2


def test_changes_between_table_versions(spark):
    from strata.operators.change_feed import version_changes
    from strata.session import run_folder
    from strata.sinks.store import TableStore

    store = TableStore.create(spark, run_folder(spark, "test-feed"))
    v1 = store.write("dim", spark.createDataFrame([("a", "x", 1), ("b", "y", 1)], "k string, v string, stamp int"))
    v2 = store.write("dim", spark.createDataFrame([("a", "x", 2), ("b", "z", 2), ("c", "w", 2)],
                                                  "k string, v string, stamp int"))
    feed = version_changes(store, "dim", ["k"], v1, v2, exclude=["stamp"])
    got = sorted((r.k, r.v, r._change_type) for r in feed.collect())
    assert got == [("b", "y", "update_preimage"), ("b", "z", "update_postimage"), ("c", "w", "insert")]


def test_snapshot_history_matches_brute_force(spark):
    import datetime as dt

    folder = os.path.join(data_dir(), "odd")
    snaps = history.snapshots(spark, folder).collect()
    dates = sorted({r.snapshot_date for r in snaps})
    state = {}
    for r in snaps:
        state[(r.customer_id, r.snapshot_date)] = (tuple(getattr(r, c) for c in history.SNAPSHOT_TRACKED),
                                                   r.updated_at)
    expected = []
    for key in {r.customer_id for r in snaps}:
        open_v = None
        for d in dates:
            cur = state.get((key, d))
            at = dt.datetime.combine(d, dt.time())
            if open_v and (cur is None or cur[0] != open_v["attrs"]):
                expected.append((key, *open_v["attrs"], open_v["updated_at"], open_v["start"], at, False))
                open_v = None
            if cur is not None and open_v is None:
                open_v = {"attrs": cur[0], "start": at, "updated_at": cur[1]}
            elif cur is not None:
                open_v["updated_at"] = cur[1]
        if open_v:
            expected.append((key, *open_v["attrs"], open_v["updated_at"], open_v["start"], None, True))
    cols = ["customer_id", *history.SNAPSHOT_TRACKED, "updated_at", "effective_start_date",
            "effective_end_date", "is_current"]
    got = history.snapshot_history(spark, folder).select(*cols)
    assert _sorted(got) == sorted(expected, key=repr)


def test_range_buckets_count_the_bounds_below(spark):
    for bounds in ([5], [1, 4, 6], [0, 2, 3, 7, 8, 9], list(range(0, 510, 2))):
        df = spark.createDataFrame([(v,) for v in [None, -1, *range(12), 509, 600]], "v int")
        for value, n in df.select("v", layout._bounds_below("v", bounds)).collect():
            assert n == (0 if value is None else sum(b < value for b in bounds))
