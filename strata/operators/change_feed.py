"""Change feed between two snapshots of a keyed table.

Keys must be unique in each snapshot. For each key the feed holds an
``insert`` (only in the new snapshot), a ``delete`` (only in the old one) or
an ``update_preimage`` / ``update_postimage`` pair (values differ,
NULL-safely); unchanged keys produce nothing. Applying the feed to the old
snapshot gives the new one.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE_TYPE = "_change_type"


def _differs(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    return cond


def feed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str],
              compare: Sequence[str] | None = None, join_keys: Sequence[str] | None = None) -> DataFrame:
    """Full outer join on the keys; one or two output rows per changed key.

    ``compare`` limits which columns count as a change (so audit columns can
    be excluded); all non-key columns are still emitted. ``join_keys``
    (default ``keys``) may add columns such as a snapshot pairing id.
    """
    join_keys = list(join_keys or keys)
    values = [c for c in new.columns if c not in join_keys]
    compare = list(compare) if compare is not None else values
    o, n = old.alias("o"), new.alias("n")
    cond = [F.col(f"o.{k}") == F.col(f"n.{k}") for k in join_keys]
    j = o.join(n, cond, "full_outer")
    in_old = F.col(f"o.{join_keys[0]}").isNotNull()
    in_new = F.col(f"n.{join_keys[0]}").isNotNull()

    def image(side: str, kind: str) -> Column:
        return F.struct(
            *[F.coalesce(F.col(f"n.{k}"), F.col(f"o.{k}")).alias(k) for k in join_keys],
            *[F.col(f"{side}.{c}").alias(c) for c in values],
            F.lit(kind).alias(CHANGE_TYPE),
        )

    changes = (
        F.when(in_old & ~in_new, F.array(image("o", "delete")))
        .when(~in_old & in_new, F.array(image("n", "insert")))
        .when(_differs(compare), F.array(image("o", "update_preimage"), image("n", "update_postimage")))
        .otherwise(F.array().cast(T.ArrayType(_row_type(new, join_keys, values))))
    )
    return j.select(F.inline(changes))


def _row_type(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> T.StructType:
    fields = {f.name: f for f in df.schema.fields}
    return T.StructType([
        *[T.StructField(k, fields[k].dataType, True) for k in keys],
        *[T.StructField(v, fields[v].dataType, True) for v in values],
        T.StructField(CHANGE_TYPE, T.StringType(), False),
    ])


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str],
                  compare: Sequence[str] | None = None) -> DataFrame:
    """Change feed from ``old`` to ``new`` (both unique by ``keys``)."""
    return feed_rows(old, new, keys, compare)


def apply_feed(snapshot: DataFrame, feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a change feed to ``snapshot``; used to verify a feed round trip."""
    keys = list(keys)
    after = feed.filter(F.col(CHANGE_TYPE).isin("insert", "update_postimage")).drop(CHANGE_TYPE)
    touched = feed.select(*keys).distinct()
    kept = snapshot.join(touched, keys, "left_anti")
    return kept.unionByName(after.select(*snapshot.columns))


def version_changes(store, table: str, keys: Sequence[str], from_version: int, to_version: int,
                    exclude: Sequence[str] = ()) -> DataFrame:
    """Change feed between two published versions of a table in a :class:`~strata.sinks.store.TableStore`.

    Buckets of keys that both versions share are neither read nor joined.
    Columns in ``exclude`` (such as refresh stamps) are carried but do not
    count as a change.
    """
    old, new = store.unshared(table, from_version, to_version)
    compare = [c for c in new.columns if c not in keys and c not in exclude]
    return feed_rows(old, new, keys, compare)
