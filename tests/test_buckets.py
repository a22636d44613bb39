import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from strata.operators.change_feed import version_changes
from strata.operators.scd import apply_scd1
from strata.plans import sales
from strata.plans.rules import EMAIL_MUST_PASS
from strata.session import run_folder
from strata.sinks.store import TableStore


def files(store, table):
    return {r[0] for r in store.read(table).select(F.input_file_name()).distinct().collect()}


def test_a_change_of_one_key_writes_one_bucket(spark):
    store = TableStore.create(spark, run_folder(spark, "test-buckets"))
    merge = lambda old, new: apply_scd1(new, ["k"], ["at"], old)
    rows = lambda ids, at: spark.range(0, 2000).where(F.col("id").isin(ids) if ids else F.lit(True)).select(F.col("id").alias("k"), F.lit(at).alias("at"))
    store.publish("t", store.stage_changes("t", rows([], 1), ["k"], merge))
    before = files(store, "t")
    store.publish("t", store.stage_changes("t", rows([77], 2), ["k"], merge))
    after = files(store, "t")
    assert len(before) >= 8 and len(before - after) == len(after - before) == 1
    for reader in (store, TableStore(spark, store.root)):
        assert sorted(map(tuple, reader.read("t").collect())) == [(k, 2 if k == 77 else 1) for k in range(2000)]
        assert reader.read("t", version=1).where("at = 2").count() == 0
    assert store.stage_changes("t", rows([5], 2).limit(0), ["k"], merge) == store.current("t")[0]
    # Folders that the current version shares with an older one stay when that is forgotten.
    store.replace({}, forget=["t"])
    store.remove(store.unreachable(["t"]))
    assert store.read("t").count() == 2000 and files(store, "t") == after


def test_the_feed_between_versions_reads_changed_buckets_only(spark):
    store = TableStore.create(spark, run_folder(spark, "test-buckets"))
    rows = lambda *kv: spark.createDataFrame(kv, "k long, v string, at int")
    merge = lambda old, new: apply_scd1(new, ["k"], ["at"], old)
    for changes in ([(k, "a", 1) for k in range(200)], [(7, "b", 2), (500, "new", 2)], [(8, None, 3)]):
        store.publish("t", store.stage_changes("t", rows(*changes), ["k"], merge))
    feed = lambda a, b: sorted(((r.k, r.v, r._change_type) for r in version_changes(store, "t", ["k"], a, b).collect()), key=repr)
    assert feed(1, 2) == [(500, "new", "insert"), (7, "a", "update_preimage"), (7, "b", "update_postimage")]
    assert feed(2, 3) == [(8, "a", "update_preimage"), (8, None, "update_postimage")]
    assert feed(2, 1) == [(500, "new", "delete"), (7, "a", "update_postimage"), (7, "b", "update_preimage")]
    assert feed(3, 3) == []
    old, new = store.unshared("t", 2, 3)
    assert 0 < old.count() == new.count() < 100
    with pytest.raises(LookupError):
        store.unshared("t", 1, 9)


def test_sales_dimensions_keep_untouched_buckets(spark, tmp_path):
    source = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "sales_records.parquet")).where(EMAIL_MUST_PASS.passes())
    path = str(tmp_path / "sales_records.parquet")
    source.write.parquet(path)
    store = TableStore.create(spark, run_folder(spark, "test-buckets"))
    flow = sales.SalesFlow(spark, store, path)
    flow.run()
    tables = (sales.DIM1, sales.DIM2, sales.DIM2_LOG)
    before = {t: files(store, t) for t in tables}
    # A made-up later change of one customer.
    one = store.read(sales.SILVER).orderBy("customer_id").first().customer_id
    changed = (source.where(F.trim("customer_id") == one).limit(1)
               .withColumns({"record_id": F.lit(10**12), "city": F.lit("Elsewhere"), "country": F.lit("DE"), "updated_at": F.lit("2026-02-01").cast("timestamp"), "extracted_at": F.lit("2026-02-01").cast("timestamp")}))
    changed.select(source.columns).write.mode("append").parquet(path)
    flow.run()
    for t in tables:
        after = files(store, t)
        assert len(before[t] - after) == 1 and len(after - before[t]) == 1
    now = store.read(sales.DIM2).where(F.col("customer_id") == one).orderBy("effective_start_date").collect()
    assert len(now) == 2 and now[0].effective_end_date == now[1].effective_start_date and now[1].city == "Elsewhere"
    assert store.read(sales.DIM1).where(F.col("customer_id") == one).first().city == "Elsewhere"
    # The same as from one run over everything.
    whole = sales.dim_type2(store.read(sales.DIM2_LOG))[1]
    columns = ["customer_id", *sales.TRACKED, "effective_start_date", "effective_end_date", "is_current"]
    assert sorted(map(repr, whole.select(columns).collect())) == sorted(map(repr, store.read(sales.DIM2).select(columns).collect()))
