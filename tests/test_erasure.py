import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from strata.operators.erasure import closed_accounts
from strata.plans import contact, sales
from strata.plans.erasure import erase_closed_accounts
from strata.plans.rules import EMAIL_MUST_PASS
from strata.session import run_folder
from strata.sinks.store import TableStore


def ids(df):
    return {(r[0] or "").strip(" ") for r in df.select("customer_id").collect()}


def test_closed_accounts_by_latest_row(spark):
    # Made-up rows for the test.
    rows = [(1, "a", "closed"), (2, "a ", " Closed "), (3, "b", "closed"), (4, " b", "active"), (5, "A", "closed"), (6, None, "closed"), (7, "c", None)]
    source = spark.createDataFrame(rows, "source_seq long, customer_id string, status string")
    assert sorted(r[0] for r in closed_accounts(source, "customer_id", "source_seq").collect()) == ["A", "a"]


def test_erased_people_leave_every_table_and_stay_away(spark, tmp_path):
    folder = os.path.join(data_dir(), "sf0.001")
    source = spark.read.parquet(f"{folder}/contact_source.parquet")
    landing = str(tmp_path / "contacts")
    cut = source.selectExpr("percentile(source_seq, 0.8)").first()[0]
    source.where(F.col("source_seq") <= cut).write.parquet(landing)
    # Only rows with well-formed emails, so that all sales layers are published.
    spark.read.parquet(f"{folder}/sales_records.parquet").where(EMAIL_MUST_PASS.passes()).write.parquet(str(tmp_path / "sales_records.parquet"))
    contacts = contact.ContactFlow(spark, TableStore.create(spark, run_folder(spark, "test-erase")), landing)
    sales_flow = sales.SalesFlow(spark, TableStore.create(spark, run_folder(spark, "test-erase")), sales.source_path(str(tmp_path)))
    contacts.run()
    for _ in range(2):
        sales_flow.run()
    # Made-up rows by which some people with sales close their account, the one with the most sales among them.
    leaving = (spark.read.parquet(sales_flow.source).where("customer_id = 'C000000007' or crc32(customer_id) % 5 = 0").select("customer_id").distinct()
               .withColumns({"source_seq": F.lit(10**12), "status": F.lit("closed")}))
    closing = source.unionByName(leaving, allowMissingColumns=True)
    closed = {r[0] for r in closed_accounts(closing, "customer_id", "source_seq").collect()}
    flows = {"contact": contacts, "sales": sales_flow}
    tables = {"contact": (contact.BRONZE, contact.SILVER, contact.QUARANTINE, contact.CURRENT, contact.HISTORY),
              "sales": (sales.BRONZE, sales.REJECTS, sales.SILVER, sales.DIM1, sales.DIM2)}
    read = lambda: {(f, t): [(r.customer_id or "").strip(" ") in closed for r in flows[f].store.read(t).select("customer_id").collect()] for f in tables for t in tables[f]}
    before = read()
    got = [tuple(r) for r in erase_closed_accounts(contacts, sales_flow, closing).collect()]
    assert [r[2:] for r in got] == [(sum(x), len(x) - sum(x)) for x in before.values()]
    assert all(r[2] for r in got if r[:2] in [("contact", "bronze"), ("contact", "silver"), ("sales", "bronze"), ("sales", "silver"), ("sales", "dim_type2")])
    assert not any(map(any, read().values()))

    # Nothing older can be read, neither through the store nor in its folders, and the reports are recomputed.
    with pytest.raises(LookupError):
        sales_flow.store.read(sales.BRONZE, version=1)
    for flow in flows.values():
        files = [os.path.join(d, f) for d, _, fs in os.walk(flow.store.root) for f in fs if f.endswith(".parquet") and "erased_keys" not in d]
        for f in files:
            held = spark.read.parquet(f)
            assert "customer_id" not in held.columns or not ids(held) & closed, f
    assert contacts.table(contact.BY_STATE).agg(F.sum("customer_count")).first()[0] == contacts.table(contact.SILVER).count()
    assert sales_flow.store.read(sales.VIEW).agg(F.sum("total_customers")).first()[0] == sales_flow.store.read(sales.SILVER).count()
    assert not any(r.rows_erased for r in erase_closed_accounts(contacts, sales_flow, closing).collect())

    # Rows that arrive later, another run, and a rebuild from the source bring nobody back, and other people's rows arrive once.
    source.where(F.col("source_seq") > cut).write.mode("append").parquet(landing)
    others = source.where(~F.trim(F.coalesce("customer_id", F.lit(""))).isin(*closed))
    want = {t: sorted(r[0] for r in df.select("source_seq").collect()) for t, df in (
        (contact.BRONZE, contact.bronze(others)), (contact.SILVER, contact.silver(contact.silver_candidates(contact.bronze(others)))))}
    for full in (False, True):
        contacts.run(full_refresh=full)
        sales_flow.run(full_refresh=full)
        assert not any(map(any, read().values()))
        for t, seen in want.items():
            assert sorted(r[0] for r in contacts.table(t).select("source_seq").collect()) == seen
        assert contacts.table(contact.CURRENT).count() == len(want[contact.SILVER])
