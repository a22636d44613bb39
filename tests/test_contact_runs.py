import os

import pytest
from pyspark.sql import functions as F

from strata.plans import contact
from strata.session import run_folder
from strata.sinks.store import TableStore
from tests.conftest import data_dir


def _counts(flow):
    return {r.layer: r.row_count for r in flow.layer_counts().collect()}


def test_two_triggered_runs_equal_one_run(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    source = spark.read.parquet(f"{folder}/contact_source.parquet")
    landing = f"{run_folder(spark, 'test-contact')}/landing"
    cut = F.lit("2025-01-01").cast("timestamp")
    flow = contact.ContactFlow(spark, TableStore.create(spark, run_folder(spark, "test-contact")), landing)
    source.filter(F.col("appended_at") < cut).write.parquet(landing)
    flow.run()
    first = _counts(flow)
    source.filter(F.col("appended_at") >= cut).write.mode("append").parquet(landing)
    flow.run()
    whole = contact.contact_daily_run(spark, folder)
    assert _counts(flow) == {r.layer: r.row_count for r in whole.collect()}
    assert first["bronze_customer"] < _counts(flow)["bronze_customer"]
    # A run with nothing new changes nothing.
    flow.run()
    assert _counts(flow) == {r.layer: r.row_count for r in whole.collect()}


def test_rule_totals_over_micro_batches_and_restarts(spark):
    from strata.operators.quality import rule_counts

    folder = os.path.join(data_dir(), "sf0.01")
    source = spark.read.parquet(f"{folder}/contact_source.parquet")
    root = run_folder(spark, "test-contact")
    landing = f"{root}/landing"
    store = TableStore.create(spark, f"{root}/tables")
    cuts = ["2024-06-01", "2024-12-01", "2025-06-01"]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = source
        if lo:
            part = part.filter(F.col("appended_at") >= F.lit(lo).cast("timestamp"))
        if hi:
            part = part.filter(F.col("appended_at") < F.lit(hi).cast("timestamp"))
        part.coalesce(1).write.mode("append").parquet(landing)
        if hi == cuts[1]:
            # First process: one file per micro-batch over what has landed so far.
            contact.ContactFlow(spark, store, landing, max_files_per_trigger=1).run_bronze()
    # A restarted process picks up the remaining files from the same checkpoint.
    flow = contact.ContactFlow(spark, store, landing, max_files_per_trigger=1)
    flow.run_bronze()
    metrics = flow.bronze_metrics()
    assert metrics.select("batch_id").distinct().count() == 4
    got = {r.rule: (r.passed, r.failed) for r in contact.totals_by_rule(metrics).collect()}
    expected = {r.rule: (r.passed, r.failed) for r in rule_counts(source, contact.BRONZE_RULES).collect()}
    assert got == expected


def test_gold_catches_up_and_gaps_are_repaired(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    flow = contact.new_flow(spark, folder, "test-contact")
    flow.run(layers=(contact.SILVER,))
    flow.run()

    def keys(table):
        return sorted(r.customer_id for r in flow.table(table).select("customer_id").collect())

    assert keys(contact.CURRENT) == keys(contact.HISTORY) == keys(contact.SILVER) != []
    before = set(keys(contact.SILVER))
    added = {r.customer_id for r in flow.repair_gaps().collect()}
    passing = flow.table(contact.BRONZE)
    for rule in contact.SILVER_RULES:
        passing = passing.where(rule.passes())
    assert added and not added & before
    assert set(keys(contact.SILVER)) == before | added == {r.customer_id for r in passing.collect()}
    assert keys(contact.CURRENT) == keys(contact.HISTORY) == keys(contact.SILVER)
    assert sum(r.customer_count for r in flow.table(contact.BY_STATE).collect()) == len(before | added)
    assert flow.repair_gaps().count() == 0
    # A refresh limited to silver also rebuilds the tables that were fed from its earlier rows.
    flow.run(full_refresh=True, layers=(contact.SILVER,))
    assert keys(contact.CURRENT) == keys(contact.HISTORY) == keys(contact.SILVER) == sorted(before)


def test_state_report_adds_up_what_each_run_brings(spark):
    source = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "contact_source.parquet"))
    root = run_folder(spark, "test-contact")
    store = TableStore.create(spark, f"{root}/tables")
    flow = contact.ContactFlow(spark, store, f"{root}/landing")

    def report_is_whole():
        rows = lambda df: sorted(map(repr, df.collect()))
        assert rows(flow.table(contact.BY_STATE)) == rows(contact.state_report(flow.table(contact.SILVER)))
        return flow.table(contact.SILVER).count()

    cut = F.lit("2025-01-01").cast("timestamp")
    source.where(F.col("appended_at") < cut).write.parquet(f"{root}/landing")
    flow.run()
    first = report_is_whole()
    source.where(F.col("appended_at") >= cut).write.mode("append").parquet(f"{root}/landing")
    flow.run()
    second = report_is_whole()
    # Each run counted only the customers that it brought.
    parts = spark.read.parquet(store.path(contact.STATE_COUNTS, 1)).groupBy("batch_id").agg(F.sum("unique_customers")).orderBy("batch_id").collect()
    assert [p[1] for p in parts] == [first, second - first] and 0 < first < second
    flow.repair_gaps()
    repaired = report_is_whole()
    flow.erase(flow.table(contact.SILVER).select("customer_id").limit(5))
    assert report_is_whole() == repaired - 5
    source.limit(0).write.mode("append").parquet(f"{root}/landing")
    flow.run()
    assert report_is_whole() == repaired - 5
    flow.run(full_refresh=True)
    assert report_is_whole() > 0


def test_readers_see_a_run_only_when_all_its_tables_are_complete(spark, monkeypatch):
    source = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "contact_source.parquet"))
    landing = f"{run_folder(spark, 'test-contact')}/landing"
    store = TableStore.create(spark, run_folder(spark, "test-contact"))
    flow = contact.ContactFlow(spark, store, landing)
    source.where("source_seq % 2 = 0").write.parquet(landing)
    flow.run()
    first = _counts(flow)
    source.where("source_seq % 2 = 1").write.mode("append").parquet(landing)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the gold tables")

    with monkeypatch.context() as m:
        m.setattr(flow, "_gold", stop)
        with pytest.raises(RuntimeError):
            flow.run()
    later = contact.ContactFlow(spark, TableStore(spark, store.root), landing)
    assert _counts(flow) == _counts(later) == first
    later.run()
    after = _counts(later)
    assert after["bronze_customer"] == contact.bronze(source).count() > first["bronze_customer"]
    assert after["gold_customer_current"] == after["gold_customer_history"] == after["silver_customer"] > first["silver_customer"]
    assert _counts(contact.ContactFlow(spark, TableStore(spark, store.root), landing)) == after
