"""Erase people from stored tables and keep them out of later loads.

A table store remembers the keys of everyone erased. Loads leave out their
rows, so neither new deliveries nor a rebuild from the source brings them back. Keys
match when they are equal without spaces around them; case counts, and rows
without a key belong to nobody.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.sinks.store import TableStore

ERASED, ERASED_KEY = "erased_keys", "erased_key"


def closed_accounts(source: DataFrame, key: str, order: str, status: str = "status", closed: str = "closed") -> DataFrame:
    """Keys whose latest row has the status ``closed``, ignoring case and spaces around it.

    A key's rows never meet in one task: only the latest of each task does.
    """
    latest = source.where(F.col(key).isNotNull()).groupBy(F.trim(key).alias(ERASED_KEY)).agg(F.max_by(status, order).alias("status"))
    return latest.where(F.lower(F.trim("status")) == closed).select(ERASED_KEY)


def remembered(store: TableStore) -> DataFrame | None:
    """The keys of everyone erased from ``store``; None if there is nobody."""
    return store.read(ERASED)


def remember(store: TableStore, keys: DataFrame) -> DataFrame:
    """Add ``keys`` (their only column) to those erased from ``store`` and return all."""
    new, old = keys.toDF("key").select(F.trim("key").alias(ERASED_KEY)).where(f"{ERASED_KEY} IS NOT NULL"), remembered(store)
    store.write(ERASED, (new if old is None else new.unionByName(old)).distinct())
    return remembered(store)


def without_erased(rows: DataFrame, key: str, erased: DataFrame | None) -> DataFrame:
    """The rows of people who weren't erased."""
    if erased is None:
        return rows
    return rows.join(broadcast_if_small(erased), F.trim(rows[key]) == erased[ERASED_KEY], "left_anti")


def remaining(store: TableStore, tables: Iterable[str], key: str, erased: DataFrame) -> tuple[dict[str, DataFrame], list[tuple[str, int, int]]]:
    """What stays of the tables that hold erased people, and for every table its name, rows to erase, and rows left."""
    rows, counts = {}, []
    for t in tables:
        df = store.read(t)
        if df is None:
            counts.append((t, 0, 0))
            continue
        kept = without_erased(df, key, erased)
        total, left = df.count(), kept.count()
        counts.append((t, total - left, left))
        if left < total:
            rows[t] = kept
    return rows, counts
