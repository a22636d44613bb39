"""First-seen deduplication of a keyed stream, decided by a sequence column.

Spark's streaming ``dropDuplicates`` keeps whichever row of a micro-batch it
meets first, so the winner can change with partitioning. Here each
micro-batch is reduced to one row per key by the smallest sequence (a
partial top-1 before the shuffle, safe for hot keys), then keys seen in
earlier batches are removed. Seen rows are kept in a state table partitioned
by batch id; a replayed batch overwrites its own partition and ignores it
when looking up earlier keys, so replays give the same result.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dedup import first_seen_per_key
from strata.operators.joins import seen_before
from strata.streaming.runs import BATCH


def init_state(spark: SparkSession, state: str, schema: T.StructType) -> None:
    """Create the state table (rows of ``schema`` plus the batch id) if it is new."""
    fields = [*schema.fields, T.StructField(BATCH, T.LongType(), True)]
    spark.createDataFrame([], T.StructType(fields)).write.mode("append").parquet(state)


def first_seen_in_batch(batch: DataFrame, batch_id: int, keys: Sequence[str], order: Sequence[str],
                        state: str, batch_rows: int | None = None) -> DataFrame:
    """Rows of ``batch`` whose key was never seen before, one per key.

    The rows are recorded in ``state`` under ``batch_id`` and returned as
    read back from there, so later steps of the batch do not recompute them.
    ``batch_rows`` bounds the batch size (used to decide on broadcasting the
    batch's keys); it is counted when not given.
    """
    spark = batch.sparkSession
    firsts = first_seen_per_key(batch, list(keys), list(order))
    schema = T.StructType([*firsts.schema.fields, T.StructField(BATCH, T.LongType(), True)])
    earlier = spark.read.schema(schema).parquet(state).filter(F.col(BATCH) < batch_id).select(*keys)
    rows = batch.count() if batch_rows is None else batch_rows
    fresh = firsts.join(seen_before(firsts, earlier, list(keys), rows=rows), list(keys), "left_anti")
    fresh.write.mode("overwrite").parquet(f"{state}/{BATCH}={batch_id}")
    return spark.read.parquet(f"{state}/{BATCH}={batch_id}")
