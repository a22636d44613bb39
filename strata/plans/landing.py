"""Sales CSV files from the drop folder: parsed records and the evolving schema."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import run_folder
from strata.sinks.store import TableStore
from strata.sources.landed_csv import SALES_TYPES, SCHEMA_COLUMNS, evolved_schema, merge_schema, parse
from strata.sources.tables import split_table_path, stream_table
from strata.streaming.runs import run_batches

LANDING = "landing_files"


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed-files table: one row per file with its path, landing time and text."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{LANDING}.parquet")


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every landed file, columns matched by header name."""
    return parse(landed_files(spark, folder))


def record_columns(store: TableStore, files: DataFrame, types: Mapping[str, str] = SALES_TYPES, table: str = "landed_columns") -> DataFrame:
    """Add the columns of ``files`` to the stored column list and return it.

    Stored columns keep their places and first files. A column that arrives
    with another type than the stored one fails, and the list stays as it was.
    """
    stored = store.read(table)
    known = [] if stored is None else stored.orderBy("position").collect()
    found = evolved_schema(files, types).orderBy("position").collect()
    merged = merge_schema([(r.column_name, r.data_type) for r in known], [(r.column_name, r.data_type) for r in found])
    first = {r.column_name: r.first_file for r in [*found, *known]}
    store.write(table, store.spark.createDataFrame([(n, t, k + 1, first[n]) for k, (n, t) in enumerate(merged)], SCHEMA_COLUMNS).coalesce(1))
    return store.read(table)


def csv_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """The ingested table's columns with type, position and the file that introduced them."""
    return record_columns(TableStore.create(spark, run_folder(spark, "csv-columns")), landed_files(spark, folder))


class CsvIngest:
    """Ingest each newly landed CSV file once, growing the table's schema.

    Files arrive as rows ``(file_path, landed_at, content)`` on a stream.
    For every micro-batch the stored column list is extended with the
    batch's new header columns (a type conflict fails the batch), the
    records are parsed by header name, stamped with audit columns and
    written under the batch id. The column list is kept as a versioned
    table next to the data.
    """

    def __init__(self, spark: SparkSession, store: TableStore, table: str = "bronze_sales_files",
                 types: Mapping[str, str] = SALES_TYPES):
        self.spark = spark
        self.store = store
        self.table = table
        self.types = types
        self.schema_table = f"{table}_columns"

    def columns(self) -> list[tuple[str, str]]:
        stored = self.store.read(self.schema_table)
        if stored is None:
            return []
        return [(r.column_name, r.data_type) for r in stored.orderBy("position").collect()]

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        incoming = [(r.column_name, r.data_type)
                    for r in evolved_schema(batch, self.types).orderBy("position").collect()]
        merged = merge_schema(self.columns(), incoming)
        self.write(batch, merged, batch_id)
        cols = self.spark.createDataFrame(
            [(n, t, i + 1) for i, (n, t) in enumerate(merged)],
            "column_name string, data_type string, position int")
        self.store.write(self.schema_table, cols)

    def write(self, batch: DataFrame, columns: list[tuple[str, str]], batch_id: int) -> None:
        """Store the records of a micro-batch's files; a replayed batch replaces its own rows."""
        rows = parse(batch, columns, self.types).withColumn("ingestion_timestamp", F.current_timestamp())
        rows.write.mode("overwrite").parquet(f"{self.path()}/batch_id={batch_id}")

    def path(self) -> str:
        return f"{self.store.root}/{self.table}"

    def run(self, stream) -> None:
        run_batches(stream, self.handle, self.store.checkpoint(self.table, 1))

    def read(self) -> DataFrame:
        return self.spark.read.option("mergeSchema", True).parquet(self.path()).drop("batch_id")


def csv_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed files into the bronze file table and read it back."""
    src, glob = split_table_path(f"{folder.rstrip('/')}/{LANDING}.parquet")
    store = TableStore.create(spark, run_folder(spark, "csv"))
    schema = spark.read.parquet(f"{src}/{glob}").schema
    ingest = CsvIngest(spark, store)
    ingest.run(stream_table(spark, src, schema, glob))
    return ingest.read()


def landing_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose content repeats an earlier file, with the original's path.

    Files are compared by a SHA-256 of their content. The first file to land
    (by time, then path) is the original; every later copy is a resend.
    The original per content is found with an aggregate (combined on each
    task before the shuffle), then joined back by hash.
    """
    files = landed_files(spark, folder).select(
        "file_path", "landed_at", F.sha2("content", 256).alias("content_sha256"))
    originals = files.groupBy("content_sha256").agg(
        F.min_by("file_path", F.struct("landed_at", "file_path")).alias("original_path"),
        F.count(F.lit(1)).alias("copies"))
    return (files.join(originals.filter(F.col("copies") > 1), "content_sha256")
            .filter(F.col("file_path") != F.col("original_path"))
            .select("file_path", "landed_at", "original_path", "content_sha256"))
