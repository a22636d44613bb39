"""Keep one row per key, the latest change or the first arrival, or leave out what is sent again.

The first two use ``row_number() == 1`` over the key. Spark plans that as a partial
top-1 per key on each map partition before the shuffle (WindowGroupLimit), so
a key holding a third of all rows still sends at most one row per map task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep each key's row with the greatest ``order`` (compared left to right).

    ``order`` should end in a unique tie-breaker; otherwise the winner among
    equal rows is arbitrary. NULL keys form one group, as in SQL grouping.
    """
    w = Window.partitionBy(*keys).orderBy(*[c.desc() for c in _as_cols(order)])
    return df.withColumn("__rank", F.row_number().over(w)).filter("__rank = 1").drop("__rank")


def first_seen_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep each key's row with the smallest ``order``: the first to arrive."""
    w = Window.partitionBy(*keys).orderBy(*[c.asc() for c in _as_cols(order)])
    return df.withColumn("__rank", F.row_number().over(w)).filter("__rank = 1").drop("__rank")


def without_repeats(df: DataFrame, at: str, order: str, within_seconds: int) -> DataFrame:
    """Leave out rows that repeat an earlier one soon after it.

    A row goes if another has a smaller ``order`` (unique), a time ``at`` that is
    the same or at most ``within_seconds`` before, and equal values in all other
    columns, NULL equalling NULL. A row that goes counts as an earlier one, too.

    Time is cut into parts of that length. A row is compared with the rows of
    its own part up to its time, then with the end of the part before, each by
    a running minimum. So the work doesn't grow with the square of the repeats.
    """
    span = within_seconds * 1_000_000
    same = [c for c in df.columns if c not in (at, order)]
    rows = df.withColumn("__at", F.unix_micros(at)).withColumn("__part", F.floor(F.col("__at") / F.lit(span)))
    part = Window.partitionBy(*same, "__part")
    up_to = part.orderBy("__at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    new = rows.withColumn("__first", F.min(order).over(up_to)).filter(F.col("__first") == F.col(order)).drop("__first")
    asking = new.withColumns({"__at": F.col("__at") - span, "__part": F.col("__part") - 1, "__there": F.lit(None).cast("long")})
    there = rows.withColumn("__there", F.col(order).cast("long"))
    since = part.orderBy(F.col("__at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (asking.withColumn("__asks", F.lit(True)).unionByName(there.withColumn("__asks", F.lit(False)))
            .withColumn("__first", F.min("__there").over(since))
            .filter(F.col("__asks") & (F.col("__first").isNull() | (F.col("__first") > F.col(order))))
            .select(*df.columns))
