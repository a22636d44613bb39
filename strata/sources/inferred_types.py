"""Column types that follow from all values of a table, not from a sample.

Each column is described by a few facts that hold for all of its values. They
come from one aggregate, whatever the number of columns, and tell both which
type the values need and whether they fit one that is already stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.landed_csv import SchemaConflict

_WHOLE = r"\A-?(0|[1-9][0-9]*)\z"
_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
#: The fact that lets a column have a type, from the narrowest type to the widest. Any value is a STRING.
TYPES = {"INT": "int32", "BIGINT": "int64", "DOUBLE": "number", "DATE": "day"}


def value_facts(columns: DataFrame) -> DataFrame:
    """One row per ``column_name`` of ``columns`` (column_name, value): its ``value_count`` without NULLs, and the facts.

    A number has no needless leading zero, so codes such as ``00501`` stay
    text, as does anything with spaces around it. Without values all facts are NULL.
    """
    value, whole = F.col("value"), F.col("value").rlike(_WHOLE)
    facts = {
        "int32": whole & value.try_cast("int").isNotNull(),
        "int64": whole & value.try_cast("bigint").isNotNull(),
        "whole": whole,
        "number": value.rlike(_NUMBER),
        "day": value.rlike(_DAY) & value.try_cast("date").isNotNull(),
    }
    return columns.groupBy("column_name").agg(F.count("value").alias("value_count"), *[F.min(F.when(value.isNotNull(), holds)).alias(name) for name, holds in facts.items()])


def narrowest_type() -> Column:
    """The type that the facts of a column call for; whole numbers beyond 64 bits stay text."""
    found = F.lit("STRING")
    for name, fact in reversed(TYPES.items()):
        holds = F.col(fact) & ~F.col("whole") if name == "DOUBLE" else F.col(fact)
        found = F.when(holds, F.lit(name)).otherwise(found)
    return found


def fits(stored: Column) -> Column:
    """Whether all values fit the type named in ``stored``."""
    out = F.lit(True)
    for name, fact in TYPES.items():
        out = F.when(stored == name, F.coalesce(F.col(fact), F.lit(True))).otherwise(out)
    return out


def typed_columns(facts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``column_name`` and ``data_type`` of every column in ``facts`` or ``stored``; stored types stay.

    Fails if a column has values that don't fit its stored type.
    """
    if stored is None:
        return facts.select("column_name", narrowest_type().alias("data_type"))
    both = facts.join(stored.select("column_name", F.col("data_type").alias("stored")), "column_name", "full_outer")
    wrong = both.where(F.col("stored").isNotNull() & ~fits(F.col("stored"))).orderBy("column_name").collect()  # one row per column at most
    if wrong:
        raise SchemaConflict("; ".join(f"column {r.column_name!r} is stored as {r.stored} but has other values" for r in wrong))
    return both.select("column_name", F.coalesce("stored", narrowest_type()).alias("data_type"))
