"""Sales CSV files from the drop folder through sales bronze into silver.

Each newly landed file is loaded once. Damaged records are set aside, the
rest passes the sales flow's bronze rules and is stored by load date. Silver
is the latest record per customer, by the order in which files landed, under
the sales flow's cleansing and rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.operators.quality import ExpectationFailed, apply_rules, observed_metrics, raise_on_failure
from strata.plans import sales
from strata.plans.landing import LANDING, CsvIngest
from strata.session import run_folder
from strata.sinks.store import TableStore
from strata.sources.landed_csv import CORRUPT, parse
from strata.sources.tables import split_table_path, stream_table

NUMBERS = {"DOUBLE": r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$", "INT": r"^ *[+-]?\d+ *$"}
#: Columns that later headers add. Files without them give NULL.
ADDED = ("phone", "segment")
ORDER = ("landed_at", "source_file_name", "line_number")


def unfit(name: str, data_type: str) -> Column:
    """Whether a text is there but isn't a number of the given type."""
    text = F.col(name)
    return text.isNotNull() & ~(text.rlike(NUMBERS[data_type]) & text.try_cast(data_type).isNotNull())


class LandedSales(CsvIngest):
    """Loads landed files into sales bronze and derives silver from it."""

    def write(self, batch: DataFrame, columns: list[tuple[str, str]], batch_id: int) -> None:
        typed = [(n, t) for n, t in columns if t != "STRING"]
        damaged = F.col(CORRUPT).isNotNull()
        for n, t in typed:
            damaged = damaged | unfit(n, t)
        rows = parse(batch, [(n, "STRING") for n, _ in columns]).withColumn("damaged", damaged).persist()
        rows.where("damaged").drop("damaged").write.mode("overwrite").parquet(f"{self.store.root}/{self.table}_damaged/batch_id={batch_id}")
        good = rows.where("NOT damaged").drop("damaged", CORRUPT).withColumns({n: F.col(n).try_cast(t) for n, t in typed})
        audited = sales.audit(good.withColumnRenamed("file_path", "source_file_name"))
        kept, counts = apply_rules(audited, sales.BRONZE_RULES, f"landed_bronze_{batch_id}")
        kept.write.mode("overwrite").partitionBy("load_date").parquet(f"{self.path()}/batch_id={batch_id}")
        rows.unpersist()
        metrics = self.spark.createDataFrame(observed_metrics(counts, sales.BRONZE_RULES), "rule string, action string, passed long, failed long")
        metrics.coalesce(1).write.mode("overwrite").parquet(f"{self.store.root}/{self.table}_rules/batch_id={batch_id}")

    def damaged(self) -> DataFrame:
        """The records set aside, all columns as text, with the raw record where its fields don't fit the header."""
        return self.spark.read.option("mergeSchema", True).parquet(f"{self.store.root}/{self.table}_damaged").drop("batch_id")

    def rule_counts(self) -> DataFrame:
        """Records that passed and broke each bronze rule, per micro-batch."""
        return self.spark.read.parquet(f"{self.store.root}/{self.table}_rules")

    def refresh_silver(self) -> tuple[DataFrame, ExpectationFailed | None]:
        """Stage silver from all of bronze and publish it unless a fail rule is broken; returns its rows and the failure."""
        bronze = self.read()
        bronze = bronze.withColumns({c: F.lit(None).cast("string") for c in ADDED if c not in bronze.columns})
        candidates = latest_per_key(sales.flagged(bronze), [sales.KEY], list(ORDER))
        kept, counts = apply_rules(candidates, sales.SILVER_RULES, "landed_silver")
        version = self.store.stage(sales.SILVER, kept)
        failure = None
        try:
            raise_on_failure(sales.SILVER, observed_metrics(counts, sales.SILVER_RULES))
            self.store.publish(sales.SILVER, version)
        except ExpectationFailed as e:
            failure = e
        return self.spark.read.parquet(self.store.path(sales.SILVER, version)), failure


def landed_sales_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed file and return the silver rows, published or not."""
    source, glob = split_table_path(f"{folder.rstrip('/')}/{LANDING}.parquet")
    flow = LandedSales(spark, TableStore.create(spark, run_folder(spark, "landed-sales")), sales.BRONZE)
    flow.run(stream_table(spark, source, spark.read.parquet(f"{source}/{glob}").schema, glob))
    silver, _ = flow.refresh_silver()
    return silver.select(F.col("customer_id").alias("client_id"), F.col("customer_name").alias("client_name"), "email", "country", "city",
                         "address", "sales_amount", "quantity", *ADDED, "ingestion_timestamp", "source_file_name", "load_date",
                         "email_valid", "country_valid")
