"""Erase people whose account is closed from the tables of both flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.erasure import closed_accounts
from strata.plans import contact, sales
from strata.session import run_folder
from strata.sinks.store import TableStore
from strata.streaming.runs import together

#: The names under which the report lists the layers of each flow.
LAYERS = {
    "contact": {contact.BRONZE: "bronze", contact.SILVER: "silver", contact.QUARANTINE: "quarantine", contact.CURRENT: "current", contact.HISTORY: "history"},
    "sales": {sales.BRONZE: "bronze", sales.REJECTS: "rejects", sales.SILVER: "silver", sales.DIM1: "dim_type1", sales.DIM2: "dim_type2"},
}


def erase_closed_accounts(contacts: contact.ContactFlow, sales_flow: sales.SalesFlow, source: DataFrame) -> DataFrame:
    """Erase everyone whose latest row in ``source``, the contact table, says closed; rows erased and left per flow and layer."""
    keys = closed_accounts(source, contact.KEY, contact.ORDER)
    found = dict(zip(LAYERS, together(lambda: contacts.erase(keys), lambda: sales_flow.erase(keys))))
    rows = [(flow, LAYERS[flow][t], erased, left) for flow, counts in found.items() for t, erased, left in counts]
    return source.sparkSession.createDataFrame(rows, "flow string, layer string, rows_erased bigint, row_count bigint")


def erasure_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run both flows once, then erase the people whose account is closed."""
    contacts = contact.new_flow(spark, folder, "erasure-contact")
    sales_flow = sales.SalesFlow(spark, TableStore.create(spark, run_folder(spark, "erasure-sales")), sales.source_path(folder))
    together(contacts.run, sales_flow.run)
    return erase_closed_accounts(contacts, sales_flow, spark.read.parquet(f"{folder.rstrip('/')}/{contact.SOURCE}.parquet"))
