"""Run a stream until it has caught up, then stop.

A triggered run (``availableNow``) processes every row that arrived since
the last run, possibly in several micro-batches, and stops by itself. The
checkpoint keeps the stream's progress between runs; a new checkpoint
folder starts the stream from the beginning.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

T = TypeVar("T")

#: Partition column of tables that keep one folder per micro-batch.
BATCH = "batch_id"


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> StreamingQuery:
    """Start a triggered ``foreachBatch`` run; see :func:`run_batches`."""
    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(availableNow=True).start()


def start_append(stream: DataFrame, path: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start a triggered append to a Parquet table; see :func:`run_append`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return start_batches(stream, write, checkpoint, name)


def await_all(*queries: StreamingQuery) -> None:
    """Wait until every query has caught up and stopped; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()


def together(*steps: Callable[[], T]) -> list[T]:
    """Run independent steps at the same time and return their results in order.

    Each step submits its own Spark jobs; Spark schedules them side by side.
    The first failure is re-raised after all steps have finished.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                name: str | None = None) -> None:
    """Feed each new micro-batch to ``handle(batch, batch_id)`` until caught up.

    ``handle`` must be idempotent per ``batch_id``: a batch that failed
    before its commit is replayed with the same id after a restart.
    """
    await_all(start_batches(stream, handle, checkpoint, name))


def run_append(stream: DataFrame, path: str, checkpoint: str, name: str | None = None) -> None:
    """Append the stream's new rows to a Parquet table until caught up.

    Each micro-batch has a folder of its own, which a replay of the batch
    replaces.
    """
    await_all(start_append(stream, path, checkpoint, name))
