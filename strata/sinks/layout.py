"""File layout jobs: partitioning, clustering, z-ordering, sizing and compaction.

Each job rewrites a table into a new folder and keeps every row; it changes
only how rows are grouped into files, which lets later scans skip files by
their min/max statistics and partition folders.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def partitioned_write(df: DataFrame, path: str, columns: Sequence[str], mode: str = "overwrite") -> None:
    """One folder per value of ``columns`` (for example the load date)."""
    df.write.mode(mode).partitionBy(*columns).parquet(path)


def _row_hash(df: DataFrame) -> Column:
    """Deterministic hash of the whole row, used as a last range-partitioning column.

    Range partitioning cannot split one value of the clustering columns; a
    value holding a large share of the rows would become one huge task and
    file. With the row hash appended, the range bounds can fall inside such
    a value, spreading it over several partitions, while every file stays
    sorted by the clustering columns. A retried task hashes the same rows
    the same way.
    """
    return F.xxhash64(*[F.col(c) for c in df.columns])


def clustered(df: DataFrame, columns: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range-partition on ``columns`` and sort within each partition.

    Each output file then covers a narrow, mostly disjoint range of the
    clustering columns. Spark samples the data to pick the range bounds.
    """
    cols = [F.col(c) for c in columns]
    keyed = df.withColumn("__h", _row_hash(df))
    by = [*cols, F.col("__h")]
    out = keyed.repartitionByRange(partitions, *by) if partitions else keyed.repartitionByRange(*by)
    return out.sortWithinPartitions(*cols).drop("__h")


def _bounds_below(column: str, bounds: list) -> Column:
    """How many of the ordered ``bounds`` are less than ``column``, by binary search (NULL: none)."""
    among = F.array(*[F.lit(b) for b in bounds])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(among, n + step - 1) < F.col(column), n + step).otherwise(n))


def _range_buckets(df: DataFrame, columns: Sequence[str], buckets: int, sample_rows: int) -> list[Column]:
    """Bucket number 0..buckets-1 of each column, from sampled range bounds.

    One count and one sample of all columns together give the bounds; the
    sample holds at most about ``sample_rows`` rows, so the driver keeps a
    bounded list whatever the table size. NULLs go to bucket 0.
    """
    total = df.count()
    fraction = min(1.0, sample_rows / total) if total else 1.0
    sample = df.select(*columns).sample(fraction=fraction, seed=17).collect()
    out = []
    for i, column in enumerate(columns):
        values = sorted(r[i] for r in sample if r[i] is not None)
        step = len(values) / buckets
        bounds = sorted({values[int(k * step)] for k in range(1, buckets) if int(k * step) < len(values)})
        out.append(_bounds_below(column, bounds) if bounds else F.lit(0))
    return out


def _interleaved(buckets: Sequence[Column], bits: int) -> Column:
    """The bits of all bucket numbers, in turns, as one sort key."""
    z = F.lit(0).cast("long")
    n = len(buckets)
    for bit in range(bits):
        for j, b in enumerate(buckets):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(b, bit).bitwiseAND(F.lit(1)), bit * n + j))
    return z


def zordered(df: DataFrame, columns: Sequence[str], partitions: int | None = None,
             bits: int = 8, sample_rows: int = 20_000) -> DataFrame:
    """Co-locate rows that are close on all ``columns`` at once (z-order)."""
    # Buckets are columns of their own, so that each is looked up once a row and not once a bit.
    buckets = {f"__b{i}": b.cast("long") for i, b in enumerate(_range_buckets(df, columns, 1 << bits, sample_rows))}
    keyed = (df.withColumns(buckets | {"__h": _row_hash(df)})
             .withColumn("__z", _interleaved([F.col(b) for b in buckets], bits)).drop(*buckets))
    by = ["__z", "__h"]
    out = keyed.repartitionByRange(partitions, *by) if partitions else keyed.repartitionByRange(*by)
    return out.sortWithinPartitions("__z").drop("__z", "__h")


def sized(df: DataFrame) -> DataFrame:
    """Even out partition sizes before a write (adaptive rebalance)."""
    return df.hint("rebalance")


def sized_write(df: DataFrame, path: str, max_records_per_file: int = 1_000_000,
                mode: str = "overwrite") -> None:
    """Write evenly sized files, each with at most ``max_records_per_file`` rows."""
    sized(df).write.mode(mode).option("maxRecordsPerFile", max_records_per_file).parquet(path)


def compact(spark: SparkSession, source: str, target: str, max_records_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite the table at ``source`` into fewer, larger files at ``target``.

    The source is left as it is (readers of it are unaffected); the caller
    publishes ``target`` as the table's next version.
    """
    sized_write(spark.read.parquet(source), target, max_records_per_file)
    return spark.read.parquet(target)


_CSV = {"header": True, "escape": '"', "nullValue": "\\N", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def csv_write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header line that :func:`csv_read` reads back without any change.

    Quotes inside fields are doubled, spaces and microseconds are kept, and
    NULL is written as ``\\N``, which tells it from an empty string.
    """
    df.write.mode(mode).options(**_CSV, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def csv_read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what :func:`csv_write` wrote."""
    return spark.read.options(**_CSV, multiLine=True).schema(schema).csv(path)


def schema_merge_append(df: DataFrame, path: str) -> None:
    """Append rows whose schema may add columns; read back with ``mergeSchema``."""
    df.write.mode("append").parquet(path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose files carry different (additive) schemas."""
    return spark.read.option("mergeSchema", True).parquet(path)


def materialize_table(spark: SparkSession, df: DataFrame, name: str, path: str, comment: str = "",
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Store ``df`` at the new ``path`` and register it as table ``name`` with a comment and properties.

    An earlier table of this function with that name is replaced once the new
    data is complete, and its files stay. Any other table is left alone: the
    call fails.
    """
    if spark.catalog.tableExists(name):
        made = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        if made.get("made_by") != "strata":
            raise ValueError(f"table {name} exists and was not made by this function")
    df.write.parquet(path)
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    props = ", ".join(f"{quoted(k)} = {quoted(v)}" for k, v in ({"made_by": "strata"} | (properties or {})).items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} USING parquet LOCATION '{path}'"
        + (f" COMMENT {quoted(comment)}" if comment else "")
        + f" TBLPROPERTIES ({props})"
    )
    return spark.table(name)
