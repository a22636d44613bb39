import os

from pyspark.sql import functions as F

from strata.plans import rules
from strata.plans.sales import SILVER, SalesFlow, source_path
from strata.session import run_folder
from strata.sinks.store import TableStore
from tests.conftest import data_dir


def test_failed_write_keeps_previous_version(spark):
    store = TableStore.create(spark, run_folder(spark, "test-store"))
    good = spark.createDataFrame([("a@b.co",)], "email string")
    rules.write_with_rules(store, "t", good, [rules.EMAIL_MUST_PASS])
    bad = spark.createDataFrame([("a@b.co",), ("nope",)], "email string")
    try:
        rules.write_with_rules(store, "t", bad, [rules.EMAIL_MUST_PASS])
        raise AssertionError("expected a failure")
    except rules.ExpectationFailed as e:
        assert e.metrics[0][3] == 1
    assert [r.email for r in store.read("t").collect()] == ["a@b.co"]
    # A fresh reader of the same root agrees.
    assert TableStore(spark, store.root).current("t")[0] == 1
    # The rejected attempt was staged as version 2 but can never be read.
    import pytest
    with pytest.raises(LookupError):
        store.read("t", version=2)
    assert store.read("t", version=1).count() == 1


def test_sales_run_blocks_silver_and_gold(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    store = TableStore.create(spark, run_folder(spark, "test-sales"))
    report = SalesFlow(spark, store, source_path(folder)).run()
    assert report.failure is not None and store.read(SILVER) is None
    assert report.published["bronze_customer"] and report.published["silver_customer_rejects"]


def test_sales_run_publishes_when_emails_are_clean(spark, tmp_path):
    folder = os.path.join(data_dir(), "sf0.001")
    src = spark.read.parquet(source_path(folder))
    clean = src.filter(F.col("email").rlike(r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$")
                       & ~F.col("email").contains("\n"))
    clean.write.parquet(str(tmp_path / "sales_records.parquet"))
    store = TableStore.create(spark, run_folder(spark, "test-sales"))
    flow = SalesFlow(spark, store, source_path(str(tmp_path)))
    report = flow.run()
    assert report.failure is None and all(report.published.values())
    counts = {r.layer: r.row_count for r in flow.layer_counts().collect()}
    assert counts["gold_customer_dim_type1"] == counts["silver_customer"] == counts["gold_customer_dim_type2"]
    # A second run adds no versions to the history: nothing changed.
    flow.run()
    counts2 = {r.layer: r.row_count for r in flow.layer_counts().collect()}
    assert counts2 == counts


def test_sales_full_refresh_rebuilds_dimensions(spark, tmp_path):
    folder = os.path.join(data_dir(), "sf0.001")
    src = spark.read.parquet(source_path(folder))
    clean = src.filter(F.col("email").rlike(r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$")
                       & ~F.col("email").contains("\n"))
    clean.write.parquet(str(tmp_path / "sales_records.parquet"))
    store = TableStore.create(spark, run_folder(spark, "test-sales"))
    flow = SalesFlow(spark, store, source_path(str(tmp_path)))
    flow.run()
    flow.run()
    # Audit columns are restamped by every run, so only business columns are compared.
    audit = ("last_updated_at", "ingestion_timestamp", "source_file_name", "load_date")

    def business(t):
        df = store.read(t)
        cols = sorted(c for c in df.columns if c not in audit)
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    incremental = {t: business(t) for t in ("gold_customer_dim_type1", "gold_customer_dim_type2")}
    report = flow.run(full_refresh=True)
    assert report.failure is None
    for t, rows in incremental.items():
        assert business(t) == rows


def test_contact_quarantine_complete_is_silver_complement(spark):
    from strata.plans import contact

    folder = os.path.join(data_dir(), "sf0.001")
    src, glob = contact.source_location(folder)
    store = TableStore.create(spark, run_folder(spark, "test-contact"))
    flow = contact.ContactFlow(spark, store, src, glob, complete_quarantine=True)
    flow.run()
    bronze = flow.table(contact.BRONZE)
    firsts = contact.silver_candidates(bronze)
    silver_ids = {r.source_seq for r in flow.table(contact.SILVER).select("source_seq").collect()}
    quarantined = {r.source_seq for r in flow.table(contact.QUARANTINE).select("source_seq").collect()}
    first_ids = {r.source_seq for r in firsts.select("source_seq").collect()}
    # Every first-seen row is either in silver or quarantined, never both.
    assert silver_ids <= first_ids and not (silver_ids & quarantined)
    assert first_ids - silver_ids <= quarantined


def test_refresh_view_publishes_new_versions(spark):
    from strata.sinks.views import refresh_view

    store = TableStore.create(spark, run_folder(spark, "test-view"))
    base = spark.createDataFrame([("US", 1.0), ("GB", 3.0)], "country string, total double")
    sql = "SELECT country, total FROM totals WHERE total > 2"
    v1 = refresh_view(store, "big_totals", sql, {"totals": base})
    assert [r.country for r in store.read("big_totals").collect()] == ["GB"]
    more = base.unionByName(spark.createDataFrame([("FR", 5.0)], "country string, total double"))
    v2 = refresh_view(store, "big_totals", sql, {"totals": more})
    assert v2 == v1 + 1
    assert sorted(r.country for r in store.read("big_totals").collect()) == ["FR", "GB"]
    assert "totals" not in [t.name for t in spark.catalog.listTables()]


def test_rule_counts_are_recorded_per_run(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    store = TableStore.create(spark, run_folder(spark, "test-sales"))
    flow = SalesFlow(spark, store, source_path(folder))
    flow.run()
    flow.run(select={"bronze_customer"})
    hist = flow.rule_history().collect()
    bronze = [r for r in hist if r.table == "bronze_customer"]
    silver = [r for r in hist if r.table == "silver_customer"]
    assert len(bronze) == 4 and len(silver) == 4
    total = spark.read.parquet(source_path(folder)).count()
    assert all(r.passed + r.failed == total for r in bronze)
    assert any(r.rule == "valid_email_format" and r.failed > 0 for r in silver)
