"""Physical plan checks: pushdown, pruning, partial top-1, no Python UDFs, file ranges."""

import os

from pyspark.sql import functions as F

from strata.plans import contact, history, landing, rules, sales
from strata.session import run_folder
from strata.sinks import layout
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def folder() -> str:
    return os.path.join(data_dir(), "sf0.001")


def test_rules_are_pushed_into_the_scan(spark):
    p = plan(sales.sales_bronze_load(spark, folder()))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(country)]" in p


def test_rule_report_reads_only_needed_columns(spark):
    p = plan(sales.sales_silver_rule_report(spark, folder()))
    read = p[p.index("ReadSchema"):].split("\n")[0]
    assert "city" not in read and "address" not in read and "quantity" not in read


def test_latest_per_key_reduces_before_the_shuffle(spark):
    df = sales.sales_silver_table(spark, folder())
    p = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in p


def test_no_python_in_the_flows(spark):
    for df in (sales.sales_silver_table(spark, folder()), sales.layer_row_counts(spark, folder()),
               rules.rule_scorecard(spark, folder()), history.customer_history(spark, folder()),
               landing.csv_scan(spark, folder()), history.snapshot_change_feed(spark, folder()),
               contact.silver_candidates(contact.bronze(spark.read.parquet(f"{folder()}/contact_source.parquet")))):
        p = plan(df)
        assert not any(n in p for n in PYTHON_NODES), p


def test_partition_filter_reaches_partitioned_bronze(spark):
    out = f"{run_folder(spark, 'test-plans')}/bronze"
    layout.partitioned_write(sales.sales_bronze_load(spark, folder()), out, ["load_date"])
    read = spark.read.parquet(out).filter(F.col("load_date") == F.current_date())
    p = plan(read)
    assert "PartitionFilters: [isnotnull(load_date" in p


def test_clustered_files_cover_separate_key_ranges(spark):
    out = f"{run_folder(spark, 'test-plans')}/clustered"
    bronze = sales.sales_bronze_load(spark, folder())
    layout.clustered(bronze, ["customer_id"], partitions=4).write.parquet(out)
    ranges = (spark.read.parquet(out).groupBy(F.col("_metadata.file_path"))
              .agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi"))
              .orderBy("lo").collect())
    assert len(ranges) == 4
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi <= b.lo


def test_clustering_spreads_a_hot_key(spark):
    # One key holds half of the rows.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 2 == 0, F.lit("HOT")).otherwise(F.format_string("K%05d", F.col("id"))).alias("k"),
        F.col("id"))
    parts = layout.clustered(df, ["k"], partitions=8)
    sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 0.3 * 20000
    assert parts.count() == 20000
