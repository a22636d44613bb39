"""Slowly changing dimensions built from a keyed change sequence.

Type 1 keeps one current row per key: the change with the greatest sequence
wins, including its NULLs. The sequence is stored with the row, so a stale
change arriving later loses.

Type 2 keeps dated versions. A new version opens when a tracked column
differs, NULL-safely, from the previous change of the key. Untracked columns
take the latest value within the version. Intervals are half-open
``[effective_start_date, effective_end_date)`` and exactly one version per
key is open (``effective_end_date`` NULL, ``is_current`` true). The history is
rebuilt from the retained change log, so it does not depend on batching,
arrival order or replays.

Ordering within a key never runs as one window over the whole key: a key
that holds a large share of the rows would land in a single task. The
sequence is cut into buckets; windows run per (key, bucket) and only the
edge row of each bucket crosses to its neighbour through a small per-key
table and an equi-join.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dedup import latest_per_key
from strata.operators.joins import broadcast_if_small
from strata.sinks.scratch import Scratch

START = "effective_start_date"
# Start of the sentinel row placed after every real version of a key.
_FAR = "9999-12-31 00:00:00"
END = "effective_end_date"
CURRENT = "is_current"


def apply_scd1(changes: DataFrame, keys: Sequence[str], sequence: Sequence[str],
               target: DataFrame | None = None) -> DataFrame:
    """Upsert ``changes`` into ``target``; the greatest sequence per key wins.

    ``target`` must carry the sequence columns of the rows it holds. Keys
    missing from ``changes`` are kept. NULL keys are rejected by the caller's
    rules; here they would form one group.
    """
    merged = changes if target is None else target.unionByName(changes, allowMissingColumns=True)
    return latest_per_key(merged, keys, list(sequence))


def newer_changes(changes: DataFrame, keys: Sequence[str], sequence: Sequence[str], target: DataFrame | None) -> DataFrame:
    """The changes that would win over the rows of ``target``, which has one row per key."""
    if target is None:
        return changes
    stored = target.select(*keys, F.struct(*sequence).alias("__stored"))
    return (changes.join(stored, list(keys), "left").where(F.col("__stored").isNull() | (F.struct(*sequence) > F.col("__stored")))
            .select(*changes.columns))


def unlogged_changes(changes: DataFrame, log: DataFrame | None, columns: Sequence[str]) -> DataFrame:
    """The changes that the log doesn't hold yet, compared by ``columns``."""
    if log is None:
        return changes
    return changes.join(log, reduce(and_, [changes[c].eqNullSafe(log[c]) for c in columns]), "left_anti")


def _bucket(df: DataFrame, seq: str, size: int) -> Column:
    if isinstance(df.schema[seq].dataType, T.IntegralType):
        return F.floor(F.col(seq) / F.lit(size))
    return F.floor(F.unix_micros(F.col(seq)) / F.lit(size * 1_000_000))


def neighbour(df: DataFrame, keys: Sequence[str], seq: str, values: Sequence[str],
              out: str, bucket_seconds: int, reverse: bool = False) -> DataFrame:
    """Add struct column ``out`` holding ``values`` of the previous row of the key.

    With ``reverse=True`` it holds the next row instead. ``seq`` must be
    unique within a key. The first (last) row of a key gets NULL. If ``seq``
    is a whole number and not a time, a bucket spans ``bucket_seconds`` numbers.
    """
    b = "__bucket"
    vals = F.struct(*[F.col(v) for v in values])
    d = df.withColumn(b, _bucket(df, seq, bucket_seconds))
    order = F.col(seq).desc() if reverse else F.col(seq).asc()
    w_in = Window.partitionBy(*keys, b).orderBy(order)
    d = d.withColumns({
        "__near": F.lag(vals, 1).over(w_in),
        "__edge_row": F.row_number().over(w_in) == 1,
    })
    pick = F.min_by if reverse else F.max_by
    edges = df.withColumn(b, _bucket(df, seq, bucket_seconds)).groupBy(*keys, b).agg(
        pick(vals, F.col(seq)).alias("__edge"))
    w_b = Window.partitionBy(*keys).orderBy(F.col(b).desc() if reverse else F.col(b).asc())
    carry = edges.withColumn("__carry", F.lag("__edge", 1).over(w_b)).select(*keys, b, "__carry")
    d = d.join(carry, [*keys, b], "left")
    return d.withColumn(out, F.when(F.col("__edge_row"), F.col("__carry")).otherwise(F.col("__near"))) \
            .drop("__near", "__edge_row", "__carry", b)


def _stored(df: DataFrame, store: bool) -> DataFrame:
    """Write ``df`` as a table in the session's shared folder and read it back.

    The history reads the reduced changes and the version rows in several
    branches, and Spark would recompute (re-read and re-shuffle) them for
    each branch. Storing them once cuts that lineage; on small inputs the
    extra write can cost more than it saves, so it can be turned off.
    """
    if not store:
        return df
    return Scratch(df.sparkSession, "history-stage").save(df, "rows")


def build_scd2(log: DataFrame, keys: Sequence[str], sequence: str, tracked: Sequence[str],
               tiebreak: Sequence[str] = (), bucket_seconds: int = 86_400,
               store_intermediates: bool = True) -> DataFrame:
    """Full type 2 history of every key in ``log``.

    ``log`` holds change rows: the keys, the ``sequence`` timestamp, tracked
    and untracked columns. Rows sharing a key and sequence value are reduced
    to the one with the greatest ``tiebreak``. Output: the log's columns
    except ``sequence``, plus ``effective_start_date``, ``effective_end_date``, ``is_current``.
    """
    keys = list(keys)
    tracked = list(tracked)
    cols = [c for c in log.columns]
    untracked = [c for c in cols if c not in keys and c not in tracked and c != sequence]
    one = _stored(latest_per_key(log, [*keys, sequence], list(tiebreak) or [sequence]), store_intermediates)

    # Previous change of each row: tracked values and the untracked values
    # of that row, which are the closing values of the version before.
    rows = neighbour(one, keys, sequence, [*tracked, *untracked], "__prev", bucket_seconds)
    starts = rows.filter(F.col("__prev").isNull() | _row_differs(tracked))
    versions = _stored(starts.select(
        *keys, F.col(sequence).alias(START), *tracked,
        *[F.col(f"__prev.{c}").alias(f"__closing_{c}") for c in untracked],
        F.lit(False).alias("__last")), store_intermediates)
    # One sentinel per key after every real version: it carries the key's
    # latest untracked values, which close the open version. Unioning it in
    # (instead of joining the latest row back per key) keeps a key with many
    # versions inside the bucketed path.
    types = {f.name: f.dataType for f in one.schema.fields}
    sentinel = latest_per_key(one, keys, [sequence]).select(
        *keys, F.lit(_FAR).cast(types[sequence]).alias(START),
        *[F.lit(None).cast(types[c]).alias(c) for c in tracked],
        *[F.col(c).alias(f"__closing_{c}") for c in untracked],
        F.lit(True).alias("__last"))
    versions = neighbour(versions.unionByName(sentinel), keys, START,
                         [START, "__last", *[f"__closing_{c}" for c in untracked]],
                         "__next", bucket_seconds, reverse=True)
    # Every real version has a next row: the following version or the sentinel.
    is_open = F.col("__next.__last")
    out = versions.filter(~F.col("__last")).select(
        *keys,
        *tracked,
        *[F.col(f"__next.__closing_{c}").alias(c) for c in untracked],
        F.col(START),
        F.when(is_open, F.lit(None).cast(types[sequence])).otherwise(F.col(f"__next.{START}")).alias(END),
        is_open.alias(CURRENT),
    )
    return out.select(*[c for c in cols if c != sequence], START, END, CURRENT)


def _row_differs(tracked: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(c).eqNullSafe(F.col(f"__prev.{c}"))
    return cond


def apply_scd2(new_changes: DataFrame, keys: Sequence[str], sequence: str, tracked: Sequence[str],
               log: DataFrame | None = None, history: DataFrame | None = None,
               tiebreak: Sequence[str] = (), bucket_seconds: int = 86_400) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of changes; return ``(new_log, new_history)``.

    Only keys touched by the batch are rebuilt (from the whole retained log);
    other keys keep their versions unchanged. Changes that the log already
    holds are left out, so applying a batch again adds nothing.
    """
    new_changes = unlogged_changes(new_changes, log, list(dict.fromkeys([*keys, sequence, *tiebreak, *tracked])))
    new_log = new_changes if log is None else log.unionByName(new_changes, allowMissingColumns=True)
    if history is None:
        return new_log, build_scd2(new_log, keys, sequence, tracked, tiebreak, bucket_seconds)
    # The batch's row count bounds the number of touched keys; small sets are
    # broadcast so the log and history are filtered without a shuffle.
    touched = broadcast_if_small(new_changes.select(*keys).distinct(), rows=new_changes.count())
    rebuilt = build_scd2(new_log.join(touched, list(keys), "left_semi").select(*new_log.columns),
                         keys, sequence, tracked, tiebreak, bucket_seconds)
    kept = history.join(touched, list(keys), "left_anti").select(*history.columns)
    return new_log, kept.unionByName(rebuilt)


def apply_snapshot(snapshot: DataFrame, keys: Sequence[str], tracked: Sequence[str], at: Column,
                   history: DataFrame | None = None) -> DataFrame:
    """Type 2 history after comparing its open versions with ``snapshot``, one row per key, taken at time ``at``.

    A version opens where the key is new or a tracked column differs, NULL
    equalling NULL, and the open version before it closes. Keys missing from
    the snapshot keep theirs. Applying the same snapshot again changes nothing.
    """
    first = snapshot.select(*keys, *tracked, at.alias(START), F.lit(None).cast("timestamp").alias(END), F.lit(True).alias(CURRENT))
    if history is None:
        return first
    columns = first.columns
    old = history.where(CURRENT).select(*keys, F.struct(*columns).alias("__old"))
    both = old.join(first.select(*keys, F.struct(*columns).alias("__new")), list(keys), "full_outer")
    same = reduce(and_, [F.col(f"__old.{c}").eqNullSafe(F.col(f"__new.{c}")) for c in tracked])
    changed = F.col("__old").isNotNull() & F.col("__new").isNotNull() & ~same
    closed = F.col("__old").withField(END, at).withField(CURRENT, F.lit(False))
    versions = F.array(F.when(changed, closed).otherwise(F.col("__old")), F.when(F.col("__old").isNull() | changed, F.col("__new")))
    current = both.select(F.explode(F.array_compact(versions)).alias("__v")).select("__v.*")
    return history.where(~F.col(CURRENT)).select(*columns).unionByName(current)


def open_history_rows(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Each key's newest row as an open version: start set, end NULL, current true."""
    newest = latest_per_key(df, keys, [order])
    return newest.select(
        *columns,
        F.col(order).alias(START),
        F.lit(None).cast("timestamp").alias(END),
        F.lit(True).alias(CURRENT),
    )


def current_dimension(df: DataFrame, columns: Sequence[str], clock: Column | None = None,
                      stamp: str = "last_updated") -> DataFrame:
    """Project dimension attributes and stamp when the row was refreshed."""
    clock = F.current_timestamp() if clock is None else clock
    return df.select(*columns, clock.alias(stamp))
