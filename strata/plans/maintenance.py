"""Layout and sink jobs over the sales bronze layer.

Each job writes the layer, reads it back and returns what it read, so the
result shows that every row survived the rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import sales
from strata.session import run_folder
from strata.sinks import layout


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_bronze_load(spark, folder)


def partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze partitioned by load date, read back."""
    out = f"{run_folder(spark, 'layout')}/bronze"
    layout.partitioned_write(_bronze(spark, folder), out, ["load_date"])
    return spark.read.parquet(out)


def clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze clustered by customer and country, read back."""
    out = f"{run_folder(spark, 'layout')}/bronze"
    layout.clustered(_bronze(spark, folder), ["customer_id", "country"]).write.parquet(out)
    return spark.read.parquet(out)


def zorder_write(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze z-ordered on customer and country, read back."""
    out = f"{run_folder(spark, 'layout')}/bronze"
    layout.zordered(_bronze(spark, folder), ["customer_id", "country"]).write.parquet(out)
    return spark.read.parquet(out)


def sized_write(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze written as evenly sized files, read back."""
    out = f"{run_folder(spark, 'layout')}/bronze"
    layout.sized_write(_bronze(spark, folder), out, max_records_per_file=50_000)
    return spark.read.parquet(out)


def compact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze as written per load (many files), compacted into a new folder."""
    root = run_folder(spark, "layout")
    _bronze(spark, folder).write.parquet(f"{root}/bronze_v1")
    return layout.compact(spark, f"{root}/bronze_v1", f"{root}/bronze_v2")


def csv_write(spark: SparkSession, folder: str) -> DataFrame:
    """Sales source written as CSV with a header and read back with the source's types."""
    out = f"{run_folder(spark, 'layout')}/sales_csv"
    src = spark.read.parquet(sales.source_path(folder))
    layout.csv_write(src, out)
    return layout.csv_read(spark, out, src.schema)


def schema_merge_append(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze appended in two loads, the second with an extra column; read with merged schema."""
    out = f"{run_folder(spark, 'layout')}/bronze"
    b = _bronze(spark, folder)
    first = b.filter(F.col("updated_at") < F.lit("2025-01-01").cast("timestamp"))
    later = b.filter(~(F.col("updated_at") < F.lit("2025-01-01").cast("timestamp"))) \
             .withColumn("sales_band", F.when(F.col("sales_amount") >= 1000, "large").otherwise("regular"))
    layout.schema_merge_append(first, out)
    layout.schema_merge_append(later, out)
    return layout.read_merged(spark, out)


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """Country totals stored with a comment and properties, read through the catalog."""
    out = f"{run_folder(spark, 'layout')}/gold_country_sales"
    return layout.materialize_table(
        spark, sales.sales_country_sales(spark, folder), "gold_country_sales", out,
        comment="Customers and their sales amounts by country, one row each",
        properties={"quality": "gold"})
