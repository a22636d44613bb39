"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of key rows shipped to every executor. A few million short
# keys stay well below typical broadcast memory limits.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int | None = None,
                       max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``rows`` is a known upper bound on the row count (for example the size of
    the micro-batch the keys came from); without it the rows are counted.
    Above the limit the DataFrame is returned unmarked and the planner
    chooses a shuffled join.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


def seen_before(keys: DataFrame, history: DataFrame, on: list[str], rows: int | None = None) -> DataFrame:
    """Rows of ``history`` whose key is among ``keys``, without shuffling ``history``.

    When ``keys`` is small (checked), it is broadcast and ``history`` is
    filtered where it lies; otherwise both sides are shuffled by key.
    """
    return history.join(broadcast_if_small(keys.select(*on), rows), on, "left_semi")
