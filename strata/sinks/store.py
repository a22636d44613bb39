"""Versioned tables under one root folder.

Each table version is written to its own directory, ``<root>/<table>/vNNNNN``.
A version becomes visible only when a row naming it is appended to the
publish log (``<root>/_published``), after its data is complete. Readers
take the highest published version, so they keep seeing the previous
version while a new one is written, and a failed or rejected write is never
seen. Nothing is overwritten in place and nothing is deleted.

A table that streams append to keeps its version and grows by one folder per
micro-batch. The log then also names the first and last batch that are
complete, and readers see no others. Finished batches can be replaced by a
revision, a folder beside them with other rows or fewer files. Readers take it
instead of the batches it covers, while streams go on as before.

A table that is changed key by key is stored in buckets of keys. A new version
writes only the buckets with changed keys and shares the others with the version before.

All reads and writes go through Spark, so the root may be any file system
Spark can reach (a shared cluster folder, HDFS or an object store).
One writer per root is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.streaming.runs import BATCH, together

LOG_SCHEMA = T.StructType([
    T.StructField("table", T.StringType(), False),
    T.StructField("version", T.IntegerType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("published_at", T.TimestampType(), False),
    T.StructField("note", T.StringType(), True),
    T.StructField("first_batch", T.LongType(), True),
    T.StructField("last_batch", T.LongType(), True),
    T.StructField("revision", T.IntegerType(), True),
    T.StructField("covered_from", T.LongType(), True),
    T.StructField("covered_to", T.LongType(), True),
    T.StructField("oldest", T.IntegerType(), True),
    T.StructField("buckets", T.IntegerType(), True),
    T.StructField("folders", T.ArrayType(T.StringType()), True),
])

BEGUN_SCHEMA = T.StructType([T.StructField("version", T.IntegerType())])


class Appended(NamedTuple):
    """The complete batches of a table that streams append to, and the revision that stands for some of them."""

    first: int
    last: int
    revision: int | None = None
    covered_from: int | None = None
    covered_to: int | None = None


class Bucketed(NamedTuple):
    """How many buckets a version has, and the folder of each one with rows."""

    buckets: int
    folders: tuple[str, ...]


BUCKET = "key_bucket"
#: A table gets about one bucket for so many rows.
ROWS_IN_BUCKET, FEWEST_BUCKETS = 1_000_000, 8


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


class TableStore:
    """Versioned Parquet tables with an append-only publish log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[str, tuple[int, str]] | None = None
        self._published: dict[str, dict[int, Appended | Bucketed | None]] = {}
        self._bucketed: dict[tuple[str, int], Bucketed] = {}
        self._staged: dict[str, int] = {}
        self._created = False

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "TableStore":
        """Start an empty store at a new ``root``."""
        store = cls(spark, root)
        spark.createDataFrame([], LOG_SCHEMA).write.mode("append").json(f"{store.root}/_published")
        store._current, store._created = {}, True
        return store

    # -- locations -----------------------------------------------------
    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v{version:05d}"

    def revision_path(self, table: str, version: int, revision: int) -> str:
        return f"{self.path(table, version)}.r{revision:05d}"

    def checkpoint(self, name: str, version: int) -> str:
        """Stream checkpoint folder bound to one table version."""
        return f"{self.root}/_checkpoints/{name}/v{version:05d}"

    def aux(self, name: str, version: int) -> str:
        """Side folder (dedup state, per-batch metrics) bound to one table version."""
        return f"{self.root}/_{name}/v{version:05d}"

    # -- publish log -----------------------------------------------------
    def _load(self) -> dict[str, tuple[int, str]]:
        if self._current is None:
            try:
                rows = (self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_published")
                        .groupBy("table", "version").agg(
                            F.min("first_batch"), F.max("last_batch"), F.max(F.struct("revision", "covered_from", "covered_to")), F.max("oldest"),
                            F.max(F.struct("buckets", "folders"))).collect())
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._published = {}
            oldest: dict[str, int] = {}
            for t, _, _, _, _, o, _ in rows:
                oldest[t] = max(oldest.get(t, 0), o or 0)
            for t, v, first, last, revised, _, parts in rows:
                if v >= oldest[t]:
                    state = Bucketed(parts.buckets, tuple(parts.folders)) if parts.buckets else None if last is None else Appended(first, last, *revised)
                    self._published.setdefault(t, {})[v] = state
            self._current = {t: (max(vs), self.path(t, max(vs))) for t, vs in self._published.items()}
        return self._current

    def current(self, table: str) -> tuple[int, str] | None:
        """``(version, path)`` of the published version, or None."""
        return self._load().get(table)

    def last_batch(self, table: str) -> int | None:
        """The last complete micro-batch of a table that streams append to; None if it was never published."""
        cur = self.current(table)
        state = cur and self._published[table][cur[0]]
        return state.last if isinstance(state, Appended) else None

    def next_version(self, table: str) -> int:
        cur = self.current(table)
        base = max(cur[0] if cur else 0, self._staged.get(table, 0), self._begun(table))
        self._staged[table] = base + 1
        self.spark.createDataFrame([(base + 1,)], BEGUN_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_begun/{table}")
        return base + 1

    def _begun(self, table: str) -> int:
        """The highest version number ever given out, so that nothing an interrupted run left is used again."""
        try:
            begun = self.spark.read.schema(BEGUN_SCHEMA).json(f"{self.root}/_begun/{table}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0
        return begun.agg({"version": "max"}).first()[0] or 0

    def publish(self, table: str, version: int, note: str = "") -> None:
        self.publish_all({table: version}, note)

    def publish_all(self, versions: dict[str, int], note: str = "", appended: dict[str, int] | None = None) -> None:
        """Publish several staged versions with one log entry file.

        ``appended`` holds the versions of tables that streams append to: all
        batches they have by now become visible. The entries land in a single
        file, so readers see either all of the new data or none of it.
        """
        appended = appended or {}
        found = dict(zip(appended, together(*[partial(self._batches, t, v) for t, v in appended.items()])))
        self._log({**{t: (v, self._bucketed.get((t, v))) for t, v in versions.items()}, **{t: (v, found[t]) for t, v in appended.items()}}, note)

    def _log(self, entries: dict[str, tuple[int, Appended | Bucketed | None]], note: str, forget: bool = False) -> None:
        """Write one log file. With ``forget``, versions before those named can't be read any more."""
        if not entries:
            return
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(t, v, self.path(t, v), now, note, *(state if isinstance(state, Appended) else [None] * 5), v if forget else None,
                 *(state if isinstance(state, Bucketed) else [None] * 2)) for t, (v, state) in entries.items()]
        (self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
         .write.mode("append").json(f"{self.root}/_published"))
        current = self._load()
        for t, (v, state) in entries.items():
            current[t] = (v, self.path(t, v))
            self._published[t] = {**({} if forget else self._published.get(t, {})), v: state}

    def _batches(self, table: str, version: int) -> Appended:
        """The first and last batch with rows, and the revision there is."""
        before = self._state(table, version)
        found = self._appended(table, version, before, None, complete=False, keep_batch=True).agg(F.min(BATCH), F.max(BATCH)).first()
        ends = [b for b in (*found, *(before[:2] if before else ())) if b is not None] or [0]
        return Appended(min(ends), max(ends), *(before[2:] if before else ()))

    def _state(self, table: str, version: int) -> Appended | None:
        self._load()
        return self._published.get(table, {}).get(version)

    def revised(self, table: str) -> bool:
        """Whether a revision replaced batches of the current version, which streams that start now would miss."""
        cur = self.current(table)
        state = cur and self._published[table][cur[0]]
        return isinstance(state, Appended) and bool(state.revision)

    def replace(self, rows: Mapping[str, DataFrame], partition_by: Mapping[str, list[str]] | None = None, note: str = "",
                forget: Iterable[str] | None = None) -> None:
        """Publish other rows in place of all that the current versions of some tables hold, all at once.

        Tables that streams append to keep their version and get a revision;
        others get a new version. Of the tables in ``forget``, changed or not,
        no older version can be read any more.
        """
        entries = {}
        for t, df in rows.items():
            version, _ = self.current(t)
            batches = self._published[t][version]
            if not isinstance(batches, Appended):
                entries[t] = (self.stage(t, df, (partition_by or {}).get(t)), None)
            else:
                revision = self.next_version(f"{t}_revisions")
                df.write.parquet(self.revision_path(t, version, revision))
                entries[t] = (version, Appended(batches.first, batches.last, revision, batches.first, batches.last))
        for t in forget or ():
            if t not in entries and self.current(t):
                version, _ = self.current(t)
                entries[t] = (version, self._published[t][version])
        self._log(entries, note, forget is not None)

    def unreachable(self, tables: Iterable[str]) -> list[str]:
        """Folders of ``tables`` that no reader of this store gets to see: replaced, forgotten or never published."""
        found = []
        for t in tables:
            self._load()
            known = self._published.get(t, {})
            kept = {self.path(t, v) for v, state in known.items() if not isinstance(state, Bucketed)}
            kept |= {self.revision_path(t, v, b.revision) for v, b in known.items() if isinstance(b, Appended) and b.revision}
            shared = {f for state in known.values() if isinstance(state, Bucketed) for f in state.folders}
            for folder in self._folders(f"{self.root}/{t}"):
                if any(f.startswith(f"{folder}/") for f in shared):
                    found += [f for f in self._folders(folder) if f not in shared]
                elif folder not in kept:
                    found.append(folder)
            for v, b in known.items():
                if isinstance(b, Appended) and b.revision:
                    found += [f for f in self._folders(self.path(t, v)) if b.covered_from <= int(f.rpartition("=")[2]) <= b.covered_to]
        return found

    def _hadoop(self, path: str) -> tuple:
        context = self.spark.sparkContext
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        return target, target.getFileSystem(context._jsc.hadoopConfiguration())

    def _folders(self, path: str) -> list[str]:
        target, system = self._hadoop(path)
        return [f"{path}/{s.getPath().getName()}" for s in (system.listStatus(target) if system.exists(target) else ()) if s.isDirectory()]

    def remove(self, folders: Iterable[str]) -> list[str]:
        """Delete ``folders`` of this store if this object created it, and so wrote them itself. Returns those that are left.

        What earlier processes wrote is for the keeper of the storage to delete.
        """
        if not self._created:
            return list(folders)
        for folder in folders:
            if not folder.startswith(f"{self.root}/"):
                raise ValueError(f"{folder} is not in this store")
            target, system = self._hadoop(folder)
            system.delete(target, True)
        return []

    # -- data --------------------------------------------------------------
    def read(self, table: str, version: int | None = None, schema: T.StructType | str | None = None) -> DataFrame | None:
        """The published version of ``table`` (or an earlier one by number); None if never published.

        Files whose columns differ need the ``schema`` of the whole table.
        """
        cur = self.current(table)
        if cur is None:
            return None
        version = cur[0] if version is None else version
        if version not in self._published[table]:
            raise LookupError(f"{table} version {version} was never published")
        batches = self._published[table][version]
        if not isinstance(batches, Appended):
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.parquet(*(batches.folders if batches else [self.path(table, version)]))
        return self._appended(table, version, batches, schema)

    def everything(self, table: str, version: int) -> DataFrame:
        """All rows of a table that streams append to, with those that readers don't see yet."""
        return self._appended(table, version, self._state(table, version), None, complete=False)

    def _appended(self, table: str, version: int, batches: Appended | None, schema: T.StructType | str | None,
                  complete: bool = True, keep_batch: bool = False) -> DataFrame:
        """The batches of a version, those that a revision covers taken from there."""
        read = lambda kind, path: (self.spark.read if kind is None else self.spark.read.schema(kind)).parquet(path)
        revised = None
        if batches and batches.revision:
            revised = read(schema, self.revision_path(table, version, batches.revision))
            if BATCH not in revised.columns:
                revised = revised.withColumn(BATCH, F.lit(batches.covered_to).cast("long"))
            schema = revised.schema
        out = read(schema, self.path(table, version))
        if complete:
            out = out.where(F.col(BATCH).between(batches.first, batches.last))
        if revised is not None:
            out = revised.fillna(batches.covered_to, [BATCH]).unionByName(out.where(~F.col(BATCH).between(batches.covered_from, batches.covered_to)))
        return out if keep_batch else out.drop(BATCH)

    def stage(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
              max_records_per_file: int | None = None) -> int:
        """Write ``df`` as the next version of ``table`` without publishing it."""
        version = self.next_version(table)
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        if max_records_per_file:
            w = w.option("maxRecordsPerFile", max_records_per_file)
        w.parquet(self.path(table, version))
        return version

    def stage_changes(self, table: str, changes: DataFrame, keys: Sequence[str], merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> int:
        """Stage a version in which only the buckets that hold keys of ``changes`` are written anew.

        ``merge`` gets the stored rows of these buckets, or None for a new
        table, and the changes, and returns all rows that the buckets have from
        then on. Without changes the published version stays. Rows of one key
        may fill several files, so a key with a large part of them is no burden.
        """
        cur, old = self.current(table), self.touched(table, changes, keys)
        state = cur and self._published[table][cur[0]]
        if cur and changes.isEmpty():
            return cur[0]
        kept: list[str] = []
        if isinstance(state, Bucketed):
            buckets, rewritten = state.buckets, set(self._buckets(changes, keys, state.buckets))
            kept = [f for f in state.folders if int(f.rpartition("=")[2]) not in rewritten]
        else:
            buckets = max(FEWEST_BUCKETS, (changes.count() + (old.count() if old is not None else 0)) // ROWS_IN_BUCKET)
        version = self.next_version(table)
        path = self.path(table, version)
        merge(old, changes).withColumn(BUCKET, bucket_of(keys, buckets)).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
        self._bucketed[table, version] = Bucketed(buckets, tuple(sorted([*kept, *self._folders(path)])))
        return version

    def touched(self, table: str, changes: DataFrame, keys: Sequence[str]) -> DataFrame | None:
        """The stored rows of all buckets that hold keys of ``changes``; all rows of a table that has no buckets."""
        cur = self.current(table)
        state = cur and self._published[table][cur[0]]
        if not isinstance(state, Bucketed):
            return self.read(table)
        some = set(self._buckets(changes, keys, state.buckets))
        folders = [f for f in state.folders if int(f.rpartition("=")[2]) in some]
        return self.spark.read.parquet(*folders) if folders else self.read(table).limit(0)

    def unshared(self, table: str, first: int, second: int) -> tuple[DataFrame, DataFrame]:
        """The rows of two published versions, without the buckets of keys that are the same files in both."""
        whole = self.read(table, first), self.read(table, second)
        if whole[0] is None:
            raise LookupError(f"{table} has not been published")
        states = self._published[table][first], self._published[table][second]
        if not all(isinstance(s, Bucketed) for s in states) or states[0].buckets != states[1].buckets:
            return whole
        same = set(states[0].folders) & set(states[1].folders)
        rest = [[f for f in s.folders if f not in same] for s in states]
        return tuple(self.spark.read.schema(df.schema).parquet(*f) if f else df.limit(0) for df, f in zip(whole, rest))

    def _buckets(self, changes: DataFrame, keys: Sequence[str], buckets: int) -> list[int]:
        return [r[0] for r in changes.select(bucket_of(keys, buckets)).distinct().collect()]

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
              note: str = "") -> int:
        """Stage and publish in one step."""
        version = self.stage(table, df, partition_by)
        self.publish(table, version, note)
        return version
