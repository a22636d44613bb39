"""Customer history jobs: change feeds between exports and dimensions over every change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.change_feed import feed_rows
from strata.operators.joins import broadcast_if_small
from strata.operators.scd import apply_scd1, build_scd2
from strata.plans import sales

SNAPSHOTS = "customer_snapshots"
SNAPSHOT_COLUMNS = ("customer_id", "customer_name", "email", "country", "city", "segment", "updated_at")


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly exports, one row per customer and export (exact copies removed)."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{SNAPSHOTS}.parquet")
    return df.dropDuplicates(["customer_id", "snapshot_date"])


def snapshot_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, deletes and updates between each export and the one before it.

    ``to_date`` is the later export of each pair. Every pair is diffed in one
    full outer join keyed by (to_date, customer_id).
    """
    snaps = snapshots(spark, folder)
    # One row per export date, so ordering them in a single task is cheap.
    dates = snaps.select("snapshot_date").distinct()
    pairs = (dates.withColumn("from_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))
             .filter(F.col("from_date").isNotNull())
             .select(F.col("snapshot_date").alias("to_date"), "from_date"))
    pairs = broadcast_if_small(pairs)  # else all exports would meet in as many tasks as there are dates
    old = snaps.join(pairs, snaps.snapshot_date == pairs.from_date).select("to_date", *SNAPSHOT_COLUMNS)
    new = snaps.join(pairs, snaps.snapshot_date == pairs.to_date).select("to_date", *SNAPSHOT_COLUMNS)
    return feed_rows(old, new, ["customer_id"], join_keys=["to_date", "customer_id"])


def sales_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleansed bronze sales row as a change of its customer."""
    b = sales.sales_bronze_load(spark, folder)
    return sales.cleanse_sales(b).select(
        sales.KEY, *sales.TRACKED, "address", "sales_amount", "quantity", *sales.SEQUENCE)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of every customer over all of its sales records."""
    return build_scd2(sales_changes(spark, folder), [sales.KEY], sales.SEQUENCE[0], list(sales.TRACKED),
                      tiebreak=list(sales.SEQUENCE[1:]))


def customer_current(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 state of every customer: its latest change wins."""
    return apply_scd1(sales_changes(spark, folder), [sales.KEY], list(sales.SEQUENCE))


SNAPSHOT_TRACKED = ("customer_name", "email", "country", "city", "segment")


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of the customer master as seen in its quarterly exports.

    A version opens at the export where a customer first appears or where an
    attribute differs from the previous export; it closes at the export where
    the attributes change or the customer is missing (deleted). A customer
    who reappears after a deletion opens a new version. ``updated_at`` takes
    the latest value within a version.
    """
    snaps = snapshots(spark, folder)
    seq = F.col("snapshot_date").cast("timestamp")
    present = snaps.select("customer_id", seq.alias("export_at"), *SNAPSHOT_TRACKED, "updated_at",
                           F.lit(False).alias("deleted"))
    deletes = (snapshot_change_feed(spark, folder).filter(F.col("_change_type") == "delete")
               .select("customer_id", F.col("to_date").cast("timestamp").alias("export_at"),
                       *[F.lit(None).cast("string").alias(c) for c in SNAPSHOT_TRACKED],
                       F.lit(None).cast("timestamp").alias("updated_at"), F.lit(True).alias("deleted")))
    history = build_scd2(present.unionByName(deletes), ["customer_id"], "export_at",
                         [*SNAPSHOT_TRACKED, "deleted"])
    return history.filter(~F.col("deleted")).drop("deleted")


def orphan_sales_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with bronze sales rows who never appear in any master export.

    Sales rows are first aggregated per customer (combined on each task, so
    a customer holding a large share of the rows is reduced before the
    shuffle); the anti-join then sees one row per customer on each side.
    """
    per_customer = sales.sales_bronze_load(spark, folder).groupBy(sales.KEY).agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.min("updated_at").alias("first_change"),
        F.max("updated_at").alias("last_change"))
    known = snapshots(spark, folder).select(sales.KEY).distinct()
    return per_customer.join(known, sales.KEY, "left_anti")
