"""All landed CSV files in one table whose column types follow from the data.

A run first keeps the records of new files as text. Once it has caught up, the
types are decided from all of their values together, so they depend neither on
how files were dealt to micro-batches nor on a list of names. Types that are
stored stay: a later file may add columns, but if its values don't fit, the run
fails before readers see anything of it, and the next run tries the same records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.landing import LANDING
from strata.session import run_folder
from strata.sinks.store import TableStore
from strata.sources.inferred_types import typed_columns, value_facts
from strata.sources.landed_csv import CORRUPT, header_columns, records, split_records, table_rows
from strata.sources.tables import split_table_path, stream_table
from strata.streaming.dedup import init_state
from strata.streaming.runs import BATCH, run_batches

_FILE = [T.StructField("file_path", T.StringType()), T.StructField("landed_at", T.TimestampType())]
TEXTS = T.StructType([
    *_FILE, T.StructField("header", T.ArrayType(T.StringType())), T.StructField("line_number", T.IntegerType()),
    T.StructField("fields", T.ArrayType(T.StringType())), T.StructField(CORRUPT, T.StringType())])
HEADERS = T.StructType([*_FILE, T.StructField("header_position", T.IntegerType()), T.StructField("column_name", T.StringType())])
#: Where a row comes from; the names begin with an underscore to keep them apart from those in headers.
ORIGIN = {"file_path": "_file_path", "landed_at": "_landed_at", "line_number": "_line_number"}


class TypedLanding:
    """Loads each landed file once into ``table``.

    Column names that differ only in case need ``spark.sql.caseSensitive``.
    """

    def __init__(self, spark: SparkSession, store: TableStore, table: str = "landed_records"):
        self.spark, self.store, self.table, self.columns_table = spark, store, table, f"{table}_columns"
        self._texts, self._headers = (store.aux(f"{table}_{part}", 1) for part in ("texts", "headers"))

    def run(self, files: DataFrame) -> None:
        """Load the new files of the stream ``files`` (file_path, landed_at, content)."""
        init_state(self.spark, self._texts, TEXTS)
        init_state(self.spark, self._headers, HEADERS)
        run_batches(files, self._keep_texts, self.store.checkpoint(self.table, 1))
        self._load()

    def _keep_texts(self, batch: DataFrame, batch_id: int) -> None:
        split_records(records(batch)).write.mode("overwrite").parquet(f"{self._texts}/{BATCH}={batch_id}")
        header_columns(batch).write.mode("overwrite").parquet(f"{self._headers}/{BATCH}={batch_id}")

    def _kept(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(path)

    def _load(self) -> None:
        """Type the records that no earlier run has published, and publish them with the column list."""
        loaded = self.store.last_batch(self.table)
        new = F.col(BATCH) > (-1 if loaded is None else loaded)
        headers = self._kept(self._headers, HEADERS).where(new)
        last = headers.agg(F.max(BATCH)).first()[0]
        if last is None:
            return
        texts = self._kept(self._texts, TEXTS).where(new & F.col(CORRUPT).isNull())
        columns = self._merged(headers, texts, texts.count())
        version = self.store.next_version(self.table) if loaded is None else self.store.current(self.table)[0]
        stage = self.store.stage(self.columns_table, columns)
        named = self.spark.read.parquet(self.store.path(self.columns_table, stage)).orderBy("position").collect()
        rows = table_rows(texts, [(r.column_name, r.data_type) for r in named]).drop(CORRUPT).withColumnsRenamed(ORIGIN)
        rows.write.mode("overwrite").parquet(f"{self.store.path(self.table, version)}/{BATCH}={last}")
        self.store.publish_all({self.columns_table: stage}, appended={self.table: version})

    def _merged(self, headers: DataFrame, texts: DataFrame, n: int) -> DataFrame:
        """The column list after ``n`` more records: names, types, places in the table, and records with and without a value."""
        # Of columns that share a name in one header, the first counts.
        once = F.size(F.array_distinct("header")) == F.size("header")
        cells = (texts.select("header", "fields", F.posexplode("header").alias("at", "column_name"))
                 .where("column_name <> ''").where(once | (F.array_position("header", F.col("column_name")) == F.col("at") + 1))
                 .select("column_name", F.nullif(F.get("fields", "at"), F.lit("")).alias("value")))
        facts = value_facts(cells.unionByName(headers.select("column_name", F.lit(None).cast("string").alias("value"))))
        stored = self.store.read(self.columns_table)
        first = headers.groupBy("column_name").agg(F.min(F.struct("landed_at", "file_path", "header_position")).alias("first"))
        found = typed_columns(facts, stored).join(facts.select("column_name", "value_count"), "column_name", "left").join(first, "column_name", "left")
        before, known = 0, self.spark.createDataFrame([], "column_name string, position int, values_before long")
        if stored is not None:
            known = stored.select("column_name", "position", F.col("value_count").alias("values_before"))
            before = stored.agg(F.max(F.col("value_count") + F.col("null_count"))).first()[0] or 0
        count = F.coalesce("value_count", F.lit(0)) + F.coalesce("values_before", F.lit(0))
        # Numbering sees one row per column.
        return (found.join(known, "column_name", "left")
                .selectExpr("*", "row_number() OVER (ORDER BY position NULLS LAST, first) AS place")
                .select("column_name", "data_type", F.col("place").alias("position"), count.alias("value_count"), (F.lit(before + n) - count).alias("null_count")))

    def columns(self) -> DataFrame:
        """column_name, data_type, position, value_count and null_count of the published table."""
        return self.store.read(self.columns_table)

    def read(self) -> DataFrame:
        """The loaded records; columns that a file lacks are NULL."""
        named = [(r.column_name, r.data_type) for r in self.columns().orderBy("position").collect()]
        origin = [(ORIGIN["file_path"], "string"), (ORIGIN["landed_at"], "timestamp"), (ORIGIN["line_number"], "int"), (BATCH, "bigint")]
        schema = ", ".join("`{}` {}".format(name.replace("`", "``"), kind) for name, kind in named + origin)
        return self.store.read(self.table, schema=schema)

    def damaged(self) -> DataFrame:
        """The records set aside, with their raw text."""
        return self._kept(self._texts, TEXTS).where(F.col(CORRUPT).isNotNull()).select("file_path", "landed_at", "line_number", CORRUPT)


def typed_landing_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed file and return the columns with their inferred types and value counts."""
    source, glob = split_table_path(f"{folder.rstrip('/')}/{LANDING}.parquet")
    flow = TypedLanding(spark, TableStore.create(spark, run_folder(spark, "typed-landing")))
    flow.run(stream_table(spark, source, spark.read.parquet(f"{source}/{glob}").schema, glob))
    return flow.columns().select("column_name", "data_type", "value_count", "null_count")
