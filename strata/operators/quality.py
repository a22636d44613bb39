"""Named quality rules: warn, drop or fail.

A rule is a name, a predicate and an action. A row passes when the
predicate is true; NULL counts as a violation. Every rule of a set sees the
same input rows, so a row about to be dropped can still trigger a fail.

Counting is done in the same pass as the data flows through: either
``observe`` on the flowing DataFrame (for tables being written) or one global
aggregate (for reports). Neither collects rows to the driver; only the
per-rule counts come back.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTIONS = ("warn", "drop", "fail")

METRICS_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType(), False),
    T.StructField("action", T.StringType(), False),
    T.StructField("passed", T.LongType(), False),
    T.StructField("failed", T.LongType(), False),
])


@dataclass(frozen=True)
class Rule:
    """A named predicate with an action taken on the rows that violate it."""

    name: str
    predicate: str | Column | Callable[[], Column]
    action: str = "warn"

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r}; expected one of {ACTIONS}")

    def passes(self) -> Column:
        """Boolean column, never NULL: true only when the predicate is true.

        The predicate is SQL text, a Column, or a function returning a Column
        (so that rules can be defined before a Spark session exists).
        """
        p = self.predicate
        if isinstance(p, str):
            p = F.expr(p)
        elif not isinstance(p, Column):
            p = p()
        return F.coalesce(p, F.lit(False))


class ExpectationFailed(RuntimeError):
    """Raised when a fail rule is violated; carries the per-rule counts."""

    def __init__(self, table: str, metrics: list[tuple[str, str, int, int]]):
        self.table = table
        self.metrics = metrics
        broken = [f"{r} ({f} rows)" for r, a, _, f in metrics if a == "fail" and f > 0]
        super().__init__(f"{table}: fail rule violated: {', '.join(broken)}")


def _flag_name(i: int) -> str:
    return f"__rule_{i}"


def rule_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with ``rule, action, passed, failed``.

    A single global aggregate: each partition counts its own rows and only
    one small row per partition reaches the final stage.
    """
    flags = df.select(*[r.passes().alias(_flag_name(i)) for i, r in enumerate(rules)])
    totals = flags.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(_flag_name(i))).alias(f"__passed_{i}") for i in range(len(rules))],
    )
    per_rule = F.array(*[
        F.struct(
            F.lit(r.name).alias("rule"),
            F.lit(r.action).alias("action"),
            F.col(f"__passed_{i}").cast("bigint").alias("passed"),
            (F.col("__rows") - F.col(f"__passed_{i}")).cast("bigint").alias("failed"),
        )
        for i, r in enumerate(rules)
    ])
    return totals.select(F.inline(per_rule))


def observe_rules(df: DataFrame, rules: Sequence[Rule], name: str) -> tuple[DataFrame, Observation]:
    """Attach per-rule pass counts to ``df`` without a second read.

    The counts become available from the returned Observation after the
    first action on the returned DataFrame (or on one derived from it).
    """
    obs = Observation(name)
    kept = F.lit(True)
    for r in rules:
        if r.action == "drop":
            kept = kept & r.passes()
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(kept).alias("__kept"),
        *[F.count_if(r.passes()).alias(f"__passed_{i}") for i, r in enumerate(rules)],
    )
    return observed, obs


def observed_metrics(obs: Observation | dict, rules: Sequence[Rule]) -> list[tuple[str, str, int, int]]:
    """Turn an Observation's counts into ``(rule, action, passed, failed)`` tuples."""
    values = obs.get if isinstance(obs, Observation) else obs
    rows = int(values.get("__rows") or 0)
    out = []
    for i, r in enumerate(rules):
        passed = int(values.get(f"__passed_{i}") or 0)
        out.append((r.name, r.action, passed, rows - passed))
    return out


def observed_totals(obs: Observation | dict) -> tuple[int, int]:
    """``(rows_in, rows_kept)`` seen by :func:`observe_rules`."""
    values = obs.get if isinstance(obs, Observation) else obs
    return int(values.get("__rows") or 0), int(values.get("__kept") or 0)


def apply_rules(df: DataFrame, rules: Sequence[Rule], name: str = "rules") -> tuple[DataFrame, Observation]:
    """Count every rule on the incoming rows, then drop rows violating a drop rule.

    Warn rules only count. Fail rules count here; the caller decides what to
    do with a violation (see :func:`raise_on_failure`), typically after the
    output has been staged but before it is published.
    """
    observed, obs = observe_rules(df, rules, name)
    drops = [r.passes() for r in rules if r.action == "drop"]
    out = observed
    for d in drops:
        out = out.filter(d)
    return out, obs


def raise_on_failure(table: str, metrics: list[tuple[str, str, int, int]]) -> None:
    """Raise :class:`ExpectationFailed` when any fail rule counted a violation."""
    if any(a == "fail" and f > 0 for _, a, _, f in metrics):
        raise ExpectationFailed(table, metrics)


def expect(df: DataFrame, rule: Rule) -> tuple[DataFrame, Observation]:
    """Single-rule form of :func:`apply_rules`."""
    return apply_rules(df, [rule], rule.name)


def fail_fast(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Abort the running job at the first row that violates a fail rule.

    The check sits in a filter so that the optimizer cannot prune it away.
    """
    out = df
    for r in rules:
        if r.action == "fail":
            out = out.filter(F.when(r.passes(), F.lit(True)).otherwise(
                F.raise_error(F.lit(f"fail rule {r.name} violated"))))
    return out


def metrics_frame(spark: SparkSession, metrics: Iterable[tuple[str, str, int, int]]) -> DataFrame:
    """Small DataFrame of per-rule counts gathered from an Observation."""
    return spark.createDataFrame(list(metrics), METRICS_SCHEMA)


def quarantine(df: DataFrame, bad: Column, clock: Column | None = None,
               column: str = "quarantine_timestamp") -> DataFrame:
    """Keep the rows matching ``bad`` and stamp when they were quarantined."""
    clock = F.current_timestamp() if clock is None else clock
    return df.filter(bad).withColumn(column, clock)


def reject_flags(reasons: Sequence[tuple[str, Column]], other: str = "Other",
                 complete: bool = False) -> tuple[Column, Column]:
    """``(reason, is_rejected)`` columns for :func:`rejects_with_reason`."""
    if complete:
        bad = [(label, ~F.coalesce(flag, F.lit(False))) for label, flag in reasons]
    else:
        bad = [(label, ~flag) for label, flag in reasons]
    reason = None
    for label, b in bad:
        reason = F.when(b, F.lit(label)) if reason is None else reason.when(b, F.lit(label))
    reason = reason.otherwise(F.lit(other))
    any_bad = bad[0][1]
    for _, b in bad[1:]:
        any_bad = any_bad | b
    return reason, any_bad


def rejects_with_reason(df: DataFrame, reasons: Sequence[tuple[str, Column]],
                        other: str = "Other", complete: bool = False,
                        column: str = "rejection_reason") -> DataFrame:
    """Keep rows with a failed validity flag, labelled with the first failing reason.

    ``reasons`` is an ordered list of ``(label, valid_flag)``. By default a
    NULL flag is neither a pass nor a fail, as in SQL three-valued logic: a
    row whose only problem is a NULL flag is not rejected. With
    ``complete=True`` a NULL flag counts as failed.
    """
    reason, any_bad = reject_flags(reasons, other, complete)
    return df.withColumn(column, reason).filter(any_bad)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column with its NULL count, from a single aggregate."""
    columns = list(columns or df.columns)
    totals = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count"))
        for c in columns
    ])))


class SchemaMismatch(ValueError):
    """Raised when a DataFrame lacks a required column or has the wrong type."""


def check_schema(df: DataFrame, required: T.StructType) -> DataFrame:
    """Check names first, then types, then return ``df`` in ``required``'s order.

    ``df.to(schema)`` alone would fill a missing nullable column with NULL,
    so the names are compared explicitly.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in required.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"missing columns: {missing}")
    wrong = [(f.name, have[f.name].simpleString(), f.dataType.simpleString())
             for f in required.fields if have[f.name] != f.dataType]
    if wrong:
        raise SchemaMismatch(f"wrong types (column, found, expected): {wrong}")
    return df.select(*[f.name for f in required.fields])
