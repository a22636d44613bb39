"""Contact flow: an appended contact table streamed through bronze and silver.

Layers, in dependency order:

* ``bronze_customer``: every appended source row with audit columns, minus
  rows without a key or with a malformed (untrimmed) email.
* ``silver_customer``: names trimmed, email trimmed and upper-cased; only the
  first row ever seen of each customer, and only if its phone has ten or
  more characters and its status is known. Later rows of a seen customer
  are discarded, whatever they contain.
* ``silver_customer_quarantine``: bronze rows with no phone, no status or
  an unknown status.
* ``gold_customer_current`` and ``gold_customer_history``: streamed from silver
  with checkpoints of their own, so they catch up whichever runs left them out
  (silver holds one row per customer, so no earlier row changes);
  ``gold_customer_by_state``: added up from counts of each batch of silver, which
  are kept, so that a run counts new customers only.

Bronze, silver and the quarantine are streaming tables: each run processes
the rows appended since the last run and stops (``availableNow``). Bronze
and silver go through ``foreachBatch`` so that rule counts are recorded per
micro-batch in the same pass as the write, and so that "first seen" is
decided by the append sequence rather than by arrival order within a batch.

Readers see what a run appended once all of its tables are complete. What an
interrupted run left appears with the next complete one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.cleanse import CONTACT_COLUMNS, add_table_audit, cleanse_contact, matches_whole
from strata.functions.patterns import EMAIL_PATTERN, VALID_STATUSES
from strata.operators.dedup import first_seen_per_key
from strata.operators.erasure import remaining, remember, remembered, without_erased
from strata.operators.quality import Rule, apply_rules, observed_metrics, observed_totals, quarantine
from strata.operators.reports import add_up_states, customers_by_state, in_state_order, row_count
from strata.operators.scd import current_dimension, open_history_rows
from strata.session import run_folder
from strata.sinks.store import TableStore
from strata.sources.tables import split_table_path, stream_table
from strata.streaming.dedup import first_seen_in_batch, init_state
from strata.streaming.runs import await_all, run_batches, start_append, start_batches

SOURCE = "contact_source"
KEY = "customer_id"
ORDER = "source_seq"

BRONZE_RULES = (
    Rule("valid_customer_id", "customer_id IS NOT NULL", "drop"),
    Rule("valid_email_format", lambda: matches_whole("email", EMAIL_PATTERN), "drop"),
)
SILVER_RULES = (
    Rule("valid_phone", "LENGTH(phone) >= 10", "drop"),
    Rule("valid_status", lambda: F.col("status").isin(*VALID_STATUSES), "drop"),
)

BRONZE = "bronze_customer"
SILVER = "silver_customer"
QUARANTINE = "silver_customer_quarantine"
CURRENT = "gold_customer_current"
HISTORY = "gold_customer_history"
BY_STATE = "gold_customer_by_state"
STREAMED = (BRONZE, SILVER, QUARANTINE)
GOLD = (CURRENT, HISTORY, BY_STATE)
LAYERS = STREAMED + GOLD
# Runs and repairs are numbered by the store, so that numbers go on across processes.
RUNS, REPAIRS = "contact_runs", "contact_repairs"
#: Customers per state and status in each batch of silver.
STATE_COUNTS = "customer_state_counts"
#: Tells which dedup state silver has after people were erased.
MOVED_STATE = "silver_first_seen_moved"

METRICS_SCHEMA = T.StructType([
    T.StructField("run_number", T.IntegerType(), False),
    T.StructField("rule", T.StringType(), False),
    T.StructField("action", T.StringType(), False),
    T.StructField("passed", T.LongType(), False),
    T.StructField("failed", T.LongType(), False),
    T.StructField("rows_read", T.LongType(), False),
    T.StructField("rows_appended", T.LongType(), False),
])


def bad_for_silver(complete: bool = False) -> Column:
    """Quarantine condition: no phone, no status, or a status outside the list.

    A short but present phone is not quarantined by default, so such a row
    is in neither silver nor the quarantine. With ``complete=True`` the
    condition is exactly "violates a silver rule", which makes the
    quarantine the complement of silver's rule filter.
    """
    if complete:
        ok = F.lit(True)
        for r in SILVER_RULES:
            ok = ok & r.passes()
        return ~ok
    return F.col("phone").isNull() | F.col("status").isNull() | ~F.col("status").isin(*VALID_STATUSES)


# -- batch forms, for reports and checks ----------------------------------------------

def bronze(source: DataFrame, clock: Column | None = None) -> DataFrame:
    """Audited source rows that have a key and a well-formed raw email."""
    out = add_table_audit(source, SOURCE, clock)
    for r in BRONZE_RULES:
        out = out.filter(r.passes())
    return out


def silver_candidates(bronze_df: DataFrame) -> DataFrame:
    """Cleansed first-seen row per customer (smallest append sequence)."""
    cleansed = cleanse_contact(bronze_df, keep=("ingestion_timestamp", ORDER))
    return first_seen_per_key(cleansed, [KEY], [ORDER])


def silver(candidates: DataFrame, clock: Column | None = None) -> DataFrame:
    """First-seen rows stamped with the processing time, minus phone and status violations."""
    clock = F.current_timestamp() if clock is None else clock
    out = candidates.withColumn("processed_timestamp", clock)
    for r in SILVER_RULES:
        out = out.filter(r.passes())
    return out


def current_table(silver_df: DataFrame, clock: Column | None = None) -> DataFrame:
    """The contact attributes of each silver customer with the refresh time."""
    return current_dimension(silver_df, CONTACT_COLUMNS, clock, "last_updated")


def history_table(silver_df: DataFrame) -> DataFrame:
    """Each customer's newest silver row as an open version starting at its processing time."""
    return open_history_rows(silver_df, [KEY], "processed_timestamp", CONTACT_COLUMNS)


def history_rows(silver_rows: DataFrame) -> DataFrame:
    """Open history versions for silver rows that are already one per customer.

    Silver keeps only the first row ever seen of each customer, so every
    silver row is its customer's newest; this projection equals
    :func:`history_table` and works on a stream of new silver rows.
    """
    return silver_rows.select(
        *CONTACT_COLUMNS,
        F.col("processed_timestamp").alias("effective_start_date"),
        F.lit(None).cast("timestamp").alias("effective_end_date"),
        F.lit(True).alias("is_current"),
    )


def state_report(silver_df: DataFrame) -> DataFrame:
    """Customers per state and status, NULL groups first."""
    return customers_by_state(silver_df)


@dataclass
class ContactRun:
    """What one run of the contact flow did."""

    run_number: int
    versions: dict[str, int] = field(default_factory=dict)
    published: dict[str, bool] = field(default_factory=dict)


class ContactFlow:
    """Runs the contact layers against one table store.

    ``source`` is a folder that receives the appended Parquet files of the
    contact table; ``glob`` picks the table's files, or the folder they are in,
    when ``source`` holds other files too.
    """

    def __init__(self, spark: SparkSession, store: TableStore, source: str, glob: str | None = None,
                 clock: Column | None = None, max_files_per_trigger: int | None = None,
                 complete_quarantine: bool = False):
        self.spark = spark
        self.store = store
        self.source = source
        self.glob = glob
        self.clock = clock
        self.max_files = max_files_per_trigger
        self.complete_quarantine = complete_quarantine
        self._schemas: dict[str, T.StructType] = {}

    # -- schemas ---------------------------------------------------------------------
    def _source_schema(self) -> T.StructType:
        if self._schemas.get("source") is None:
            path = f"{self.source}/{self.glob}" if self.glob and "*" not in self.glob else self.source
            self._schemas["source"] = self.spark.read.parquet(path).schema
        return self._schemas["source"]

    def _bronze_schema(self) -> T.StructType:
        if self._schemas.get("bronze") is None:
            empty = self.spark.createDataFrame([], self._source_schema())
            self._schemas["bronze"] = add_table_audit(empty, SOURCE, self.clock).schema
        return self._schemas["bronze"]

    def _silver_schema(self) -> T.StructType:
        if self._schemas.get("silver") is None:
            empty = self.spark.createDataFrame([], self._bronze_schema())
            self._schemas["silver"] = silver(silver_candidates(empty), self.clock).schema
        return self._schemas["silver"]

    # -- layers ----------------------------------------------------------------------
    def _bronze_stream(self, version: int, run_number: int) -> None:
        st = self.store
        out, metrics_path = st.path(BRONZE, version), st.aux("bronze_metrics", version)
        stream = stream_table(self.spark, self.source, self._source_schema(), self.glob, self.max_files)
        erased = remembered(st)

        def handle(batch: DataFrame, batch_id: int) -> None:
            audited = add_table_audit(without_erased(batch, KEY, erased), SOURCE, self.clock)
            kept, obs = apply_rules(audited, BRONZE_RULES, f"contact_bronze_{batch_id}")
            kept.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
            self._write_metrics(metrics_path, batch_id, run_number, obs, BRONZE_RULES)

        run_batches(stream, handle, st.checkpoint(BRONZE, version))

    def _silver_stream(self, bronze_version: int, version: int, run_number: int) -> StreamingQuery:
        st = self.store
        out = st.path(SILVER, version)
        state = self._first_seen(version)
        metrics_path = st.aux("silver_metrics", version)
        stream = self.spark.readStream.schema(self._bronze_schema()).parquet(st.path(BRONZE, bronze_version))

        def handle(batch: DataFrame, batch_id: int) -> None:
            cleansed = cleanse_contact(batch, keep=("ingestion_timestamp", ORDER))
            firsts_now = first_seen_in_batch(cleansed, batch_id, [KEY], [ORDER], state)
            clock = F.current_timestamp() if self.clock is None else self.clock
            stamped = firsts_now.withColumn("processed_timestamp", clock)
            kept, obs = apply_rules(stamped, SILVER_RULES, f"contact_silver_{batch_id}")
            kept.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
            self._write_metrics(metrics_path, batch_id, run_number, obs, SILVER_RULES)

        init_state(self.spark, state, T.StructType(self._silver_schema().fields[:-1]))
        return start_batches(stream, handle, st.checkpoint(SILVER, version))

    def _first_seen(self, version: int) -> str:
        """The dedup state of a silver version; it moves when people are erased from it."""
        moves = self.store.read(MOVED_STATE)
        return self.store.aux("silver_first_seen" if moves is None else f"silver_first_seen{moves.first()[0]}", version)

    def _quarantine_stream(self, bronze_version: int, version: int) -> StreamingQuery:
        st = self.store
        clock = F.current_timestamp() if self.clock is None else self.clock
        stream = self.spark.readStream.schema(self._bronze_schema()).parquet(st.path(BRONZE, bronze_version))
        return start_append(quarantine(stream, bad_for_silver(self.complete_quarantine), clock),
                            st.path(QUARANTINE, version), st.checkpoint(QUARANTINE, version))

    def _gold(self, silver_version: int, want: set[str], refresh: bool) -> tuple[dict[str, int], dict[str, int]]:
        """Bring the wanted gold tables up to date with silver.

        Returns the versions of the streamed tables, and the staged state report.
        """
        streams, started, staged = {}, [], {}
        silver_path = self.store.path(SILVER, silver_version)
        for t, project in ((CURRENT, lambda df: current_table(df, self.clock)), (HISTORY, history_rows)):
            if t in want:
                v = streams[t] = self._version(t, refresh)
                rows = self.spark.readStream.schema(self._silver_schema()).parquet(silver_path)
                started.append(start_append(project(rows), self.store.path(t, v), self.store.checkpoint(t, v)))
        if BY_STATE in want:
            v = streams[STATE_COUNTS] = self._version(STATE_COUNTS, refresh)
            rows = self.spark.readStream.schema(self._silver_schema()).parquet(silver_path)
            counts = self.store.path(STATE_COUNTS, v)

            def count(batch: DataFrame, batch_id: int) -> None:
                state_report(batch).coalesce(1).write.mode("overwrite").parquet(f"{counts}/batch_id={batch_id}")

            started.append(start_batches(rows, count, self.store.checkpoint(STATE_COUNTS, v)))
        await_all(*started)
        if BY_STATE in want:
            # No customer is in two batches of silver, so distinct ones add up too.
            staged[BY_STATE] = self.store.stage(BY_STATE, add_up_states(self.store.everything(STATE_COUNTS, v)))
        return streams, staged

    def _write_metrics(self, path: str, batch_id: int, run_number: int, obs, rules) -> None:
        rows_read, rows_kept = observed_totals(obs)
        rows = [(run_number, r, a, p, f, rows_read, rows_kept) for r, a, p, f in observed_metrics(obs, rules)]
        (self.spark.createDataFrame(rows, METRICS_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))

    # -- runs ------------------------------------------------------------------------
    def _version(self, table: str, refresh: bool) -> int:
        """The version that streams go on appending to, or a new one."""
        cur = self.store.current(table)
        return self.store.next_version(table) if cur is None or refresh else cur[0]

    def _begun(self, table: str) -> bool:
        """Whether earlier runs left what ``table`` goes on from."""
        return self.store.current(STATE_COUNTS if table == BY_STATE else table) is not None

    def run_bronze(self, full_refresh: bool = False) -> ContactRun:
        """Process newly appended source rows into bronze only."""
        return self.run(full_refresh, layers=(BRONZE,))

    def run(self, full_refresh: bool = False, layers: tuple[str, ...] = LAYERS) -> ContactRun:
        """One run of the contact layers; ``full_refresh`` rebuilds them from the whole source.

        ``layers`` limits the run to some tables and what they depend on
        (bronze always runs). A full refresh starts new checkpoints and new
        dedup state and writes every table as a new version, published only
        once all are complete. It includes every table published before, as
        these would otherwise go on from rows that are no longer there. A run
        that starts a table whose input was compacted or partly erased refreshes
        all as well, because streams begin with batches that are gone.
        """
        want = set(layers) | {BRONZE}
        new = {t for t in want if not self._begun(t)}
        full_refresh |= bool(new & {SILVER, QUARANTINE, *GOLD} and self.store.revised(BRONZE) or new & set(GOLD) and self.store.revised(SILVER))
        if full_refresh:
            want |= {t for t in LAYERS if self.store.current(t)}
        if want & set(GOLD):
            want.add(SILVER)
        run = ContactRun(self.store.next_version(RUNS))
        streams = {}
        bv = streams[BRONZE] = self._version(BRONZE, full_refresh)
        self._bronze_stream(bv, run.run_number)
        # Silver and the quarantine both read bronze only, so they run side by side.
        started = []
        if SILVER in want:
            sv = streams[SILVER] = self._version(SILVER, full_refresh)
            started.append(self._silver_stream(bv, sv, run.run_number))
        if QUARANTINE in want:
            qv = streams[QUARANTINE] = self._version(QUARANTINE, full_refresh)
            started.append(self._quarantine_stream(bv, qv))
        await_all(*started)
        staged = {}
        if want & set(GOLD):
            gold, staged = self._gold(streams[SILVER], want, full_refresh)
            streams |= gold
        self.store.publish_all(staged, "full refresh" if full_refresh else "", appended=streams)
        run.versions = streams | staged
        run.published = dict.fromkeys(run.versions, True)
        return run

    def repair_gaps(self) -> DataFrame:
        """Bring back customers whom silver lost because their first-seen row broke a silver rule.

        Each gets the earliest of its bronze rows that passes all rules, if there
        is one. The rows are added to silver and passed on to the published gold
        tables. Returns the added rows; a second repair adds none.
        """
        passing = cleanse_contact(self.table(BRONZE), keep=("ingestion_timestamp", ORDER))
        for r in SILVER_RULES:
            passing = passing.filter(r.passes())
        clock = F.current_timestamp() if self.clock is None else self.clock
        version = self.store.current(SILVER)[0]
        # All of silver, with what an interrupted run or repair has already added.
        there = self.store.everything(SILVER, version).select(KEY)
        found = (first_seen_per_key(passing, [KEY], [ORDER]).join(there, KEY, "left_anti")
                 .withColumn("processed_timestamp", clock))
        # Below zero, so that no batch of the silver stream has the same number.
        path = f"{self.store.path(SILVER, version)}/batch_id={-self.store.next_version(REPAIRS)}"
        found.write.parquet(path)
        gold, staged = self._gold(version, {t for t in GOLD if self._begun(t)}, refresh=False)
        self.store.publish_all(staged, "repair", appended=gold | {SILVER: version})
        return self.spark.read.parquet(path)

    def erase(self, keys: DataFrame) -> list[tuple[str, int, int]]:
        """Erase the people with these ``keys`` from every table, and keep them out of later runs.

        To be called between complete runs. Returns the rows erased and left
        per layer with keys, 0 for those never published. Earlier versions can't
        be read afterwards. See :mod:`strata.operators.erasure` for how keys match.
        """
        st, erased = self.store, remember(self.store, keys)
        layers = (BRONZE, SILVER, QUARANTINE, CURRENT, HISTORY)
        rows, counts = remaining(st, layers, KEY, erased)
        old = []
        if st.current(SILVER):
            version = st.current(SILVER)[0]
            state = self._first_seen(version)
            kept = without_erased(self.spark.read.parquet(state), KEY, erased)
            if kept.count() < self.spark.read.parquet(state).count():
                old = [state]
                move = st.next_version(f"{MOVED_STATE}_number")
                kept.write.partitionBy("batch_id").parquet(st.aux(f"silver_first_seen{move}", version))
                st.write(MOVED_STATE, self.spark.createDataFrame([(move,)], "number int").coalesce(1))
        if st.current(BY_STATE) and SILVER in rows:
            rows[BY_STATE] = state_report(rows[SILVER])
            if self._begun(BY_STATE):
                rows[STATE_COUNTS] = rows[BY_STATE]
        st.replace(rows, note="erasure", forget=LAYERS)
        st.remove([*old, *st.unreachable(LAYERS)])
        return counts

    def compact_bronze(self, rows_per_file: int = 1_000_000) -> tuple[int, int]:
        """Keep the rows of bronze in fewer files, if they fit; returns the number of files before and after.

        The stream goes on from its checkpoint. Readers see the old files until
        the new ones are complete; the old ones stay in place, so that running
        queries can end.
        """
        count = lambda: self.table(BRONZE).select(F.input_file_name().alias("f")).distinct().count()
        bronze_df, before = self.table(BRONZE), count()
        files = max(1, -(-bronze_df.count() // rows_per_file))
        if files >= before:
            return before, before
        self.store.replace({BRONZE: bronze_df.coalesce(files)}, note="compaction")
        return before, count()

    # -- reading ---------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        df = self.store.read(name)
        if df is None:
            raise LookupError(f"{name} has not been published")
        return df

    def layer_counts(self) -> DataFrame:
        parts = [row_count(self.table(t), t) for t in LAYERS]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def bronze_metrics(self) -> DataFrame:
        """Per-batch bronze rule counts of the published bronze version."""
        v = self.store.current(BRONZE)[0]
        return self.spark.read.parquet(self.store.aux("bronze_metrics", v))


def source_location(folder: str) -> tuple[str, str]:
    """Streaming location of the contact table inside a folder of tables."""
    return split_table_path(f"{folder.rstrip('/')}/{SOURCE}.parquet")


def new_flow(spark: SparkSession, folder: str, job: str) -> ContactFlow:
    src, glob = source_location(folder)
    return ContactFlow(spark, TableStore.create(spark, run_folder(spark, job)), src, glob)


# -- jobs over a folder holding the contact table --------------------------------------

def contact_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run from empty outputs: row count of each published table."""
    flow = new_flow(spark, folder, "contact")
    flow.run()
    return flow.layer_counts()


def contact_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """A daily run followed by a full refresh: row counts of the rebuilt tables."""
    flow = new_flow(spark, folder, "contact")
    flow.run()
    flow.run(full_refresh=True)
    return flow.layer_counts()


def _layer(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Run only ``name`` and the tables it depends on, then read it back."""
    flow = new_flow(spark, folder, "contact")
    flow.run(layers=(name,))
    return flow.table(name)


def contact_bronze_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows written by the contact stream, read back."""
    return _layer(spark, folder, BRONZE)


def contact_silver_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows written by the contact stream, read back."""
    return _layer(spark, folder, SILVER)


def contact_quarantine_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows written by the contact stream, read back."""
    return _layer(spark, folder, QUARANTINE)


def contact_current_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _layer(spark, folder, CURRENT)


def contact_history_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _layer(spark, folder, HISTORY)


def contact_state_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per state and status after a run, NULL groups first."""
    return in_state_order(_layer(spark, folder, BY_STATE))


def contact_gap_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that a repair after a daily run brings back into silver."""
    flow = new_flow(spark, folder, "contact")
    flow.run()
    return flow.repair_gaps().drop(ORDER).withColumnRenamed(KEY, "client_id")


def stream_rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rule totals over every micro-batch of the contact stream."""
    flow = new_flow(spark, folder, "contact")
    flow.run_bronze()
    return totals_by_rule(flow.bronze_metrics())


def totals_by_rule(metrics: DataFrame) -> DataFrame:
    """Sum per-batch rule counts; each batch is stored once, under its batch id."""
    return metrics.groupBy("rule").agg(F.sum("passed").cast("bigint").alias("passed"),
                                       F.sum("failed").cast("bigint").alias("failed"))
