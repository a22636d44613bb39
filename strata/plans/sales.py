"""Sales flow: records -> bronze -> silver (+ rejects) -> dimensions and country totals.

Layers, in dependency order:

* ``bronze_customer``: every source row with audit columns, minus rows
  without a key or a country; partitioned by load date.
* ``silver_customer_rejects``: bronze rows with an invalid email or country,
  labelled with the first reason.
* ``silver_customer``: the latest row per customer (by change time, then
  delivery time, then record id), cleansed and flagged, minus invalid
  countries. A row with a malformed email blocks publishing of silver and
  everything downstream of it.
* ``gold_customer_dim_type1`` / ``gold_customer_dim_type2``: current-state and
  full-history dimensions fed with each run's silver rows.
* ``gold_country_sales`` and the stored view ``mv_country_sales``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.cleanse import add_file_audit, cleanse_sales, validity_flags
from strata.operators.dedup import latest_per_key
from strata.operators.erasure import remaining, remember, remembered, without_erased
from strata.operators.quality import (
    ExpectationFailed,
    Rule,
    apply_rules,
    null_counts as count_nulls,
    observed_metrics,
    raise_on_failure,
    reject_flags,
    rejects_with_reason,
    rule_counts,
)
from strata.operators.reports import countries_by_sales, country_sales, row_count
from strata.operators.scd import apply_scd1, apply_scd2, apply_snapshot, newer_changes, unlogged_changes
from strata.session import run_folder
from strata.streaming.runs import together
from strata.sinks.scratch import Scratch
from strata.sinks.store import TableStore
from strata.sinks.views import refresh_view, view_query
from strata.sources.tables import scan_table

SOURCE = "sales_records"
KEY = "customer_id"
# Change order of a customer's records: change time, then delivery time,
# then the source row id as the final tie-breaker.
SEQUENCE = ("updated_at", "extracted_at", "record_id")
TRACKED = ("customer_name", "email", "country", "city")

BRONZE_RULES = (
    Rule("valid_customer_id", "customer_id IS NOT NULL", "drop"),
    Rule("valid_country", "country IS NOT NULL", "drop"),
)
SILVER_RULES = (
    Rule("valid_email_format", "email_valid = true", "fail"),
    Rule("valid_country_code", "country_valid = true", "drop"),
    Rule("has_customer_name", "customer_name IS NOT NULL", "warn"),
    Rule("positive_sales", "sales_amount >= 0", "warn"),
)

BRONZE = "bronze_customer"
REJECTS = "silver_customer_rejects"
SILVER = "silver_customer"
DIM1 = "gold_customer_dim_type1"
DIM2 = "gold_customer_dim_type2"
DIM2_LOG = "gold_customer_dim_type2_changes"
COUNTRY = "gold_country_sales"
VIEW = "mv_country_sales"
LAYERS = (BRONZE, REJECTS, SILVER, DIM1, DIM2, COUNTRY, VIEW)

VIEW_SQL = (Path(__file__).with_name("mv_country_sales.sql")).read_text()


def source_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{SOURCE}.parquet"


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """The sales table with the path of the file each row came from."""
    return scan_table(spark, path, file_column="source_file_name")


def audit(source: DataFrame, clock: Column | None = None, today: Column | None = None) -> DataFrame:
    data = [c for c in source.columns if c != "source_file_name"]
    out = add_file_audit(source, F.col("source_file_name"), clock, today)
    return out.select(*data, "ingestion_timestamp", "source_file_name", "load_date")


def bronze(source: DataFrame, clock: Column | None = None, today: Column | None = None) -> DataFrame:
    """Audited source rows that have a key and a country."""
    out = audit(source, clock, today)
    for r in BRONZE_RULES:
        out = out.filter(r.passes())
    return out


def flagged(bronze_df: DataFrame, trim_name: bool = True) -> DataFrame:
    return validity_flags(cleanse_sales(bronze_df, trim_name=trim_name))


def rejects(bronze_df: DataFrame, complete: bool = False) -> DataFrame:
    """Bronze rows with an invalid email or country and the first reason.

    The name is not trimmed here. By default a NULL email with a valid
    country is not rejected (its flag is NULL, not false); ``complete=True``
    rejects it as an invalid email.
    """
    return rejects_with_reason(flagged(bronze_df, trim_name=False), reject_reasons(), complete=complete)


def reject_reasons() -> list[tuple[str, Column]]:
    """Reject reasons in order of precedence, each with the flag that must hold."""
    return [("Invalid email", F.col("email_valid")), ("Invalid country", F.col("country_valid"))]


def silver_candidates(bronze_df: DataFrame) -> DataFrame:
    """Latest row per customer, cleansed and flagged, before any silver rule."""
    return latest_per_key(flagged(bronze_df), [KEY], list(SEQUENCE))


def silver(candidates: DataFrame) -> DataFrame:
    """Candidates minus those violating the drop rule."""
    out = candidates
    for r in SILVER_RULES:
        if r.action == "drop":
            out = out.filter(r.passes())
    return out


def silver_rule_report(candidates: DataFrame) -> DataFrame:
    """Passed and failed counts of the silver rules, and whether publishing is blocked."""
    return rule_counts(candidates, SILVER_RULES).withColumn(
        "blocks_publish", (F.col("action") == "fail") & (F.col("failed") > 0))


def dim_type1(silver_df: DataFrame, target: DataFrame | None = None,
              clock: Column | None = None) -> DataFrame:
    """Current state per customer; the sequence columns are kept so a stale change loses."""
    clock = F.current_timestamp() if clock is None else clock
    changes = silver_df.select(KEY, *TRACKED, *SEQUENCE, clock.alias("last_updated_at"))
    return apply_scd1(changes, [KEY], list(SEQUENCE), target)


def dim_type2(silver_df: DataFrame, log: DataFrame | None = None,
              history: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Full history per customer; returns ``(change_log, history)``."""
    return apply_scd2(silver_df, [KEY], SEQUENCE[0], list(TRACKED), log, history,
                      tiebreak=list(SEQUENCE[1:]))


def record_snapshot(store: TableStore, silver_df: DataFrame, at: Column, table: str = "gold_customer_versions") -> DataFrame:
    """Apply one run's silver rows to the stored versions of each customer and publish the result.

    Versions start and end at run times, unlike those of :func:`dim_type2`,
    which follow the records' own change times.
    """
    store.write(table, apply_snapshot(silver_df, [KEY], list(TRACKED), at, store.read(table)))
    return store.read(table)


def gold_country_sales(silver_df: DataFrame) -> DataFrame:
    return country_sales(silver_df)


def materialized_view(spark: SparkSession, gold: DataFrame) -> DataFrame:
    """The stored view's query over ``gold_country_sales``."""
    return view_query(spark, VIEW_SQL, {COUNTRY: gold})


@dataclass
class RunReport:
    """What one run did to each layer."""

    published: dict[str, bool] = field(default_factory=dict)
    metrics: dict[str, list[tuple[str, str, int, int]]] = field(default_factory=dict)
    failure: ExpectationFailed | None = None


class SalesFlow:
    """Runs the sales layers against one table store.

    ``select`` limits a run to the named layers (a selected refresh); their
    inputs are read from the store as published. A blocked silver layer
    leaves silver and all gold layers at their previous versions.
    """

    def __init__(self, spark: SparkSession, store: TableStore, source: str,
                 clock: Column | None = None, today: Column | None = None):
        self.spark = spark
        self.store = store
        self.source = source
        self.clock = clock
        self.today = today

    def _record(self, report: RunReport, metrics: dict[str, list]) -> None:
        """Keep this run's per-rule counts in the report and in the store's rule log."""
        report.metrics.update(metrics)
        rows = [(table, *m) for table, ms in metrics.items() for m in ms]
        if not rows:
            return
        df = self.spark.createDataFrame(rows, "table string, rule string, action string, "
                                              "passed bigint, failed bigint")
        df.withColumn("recorded_at", F.current_timestamp()).coalesce(1) \
          .write.mode("append").json(f"{self.store.root}/_rule_metrics")

    def run(self, select: set[str] | None = None, full_refresh: bool = False) -> RunReport:
        """One run over the selected layers (all by default).

        Dimensions normally apply this run's silver rows onto their previous
        versions. With ``full_refresh`` they are rebuilt from the retained
        change log plus this run's rows instead, so a history damaged by a
        bad earlier version is recomputed from its inputs.
        """
        want = set(LAYERS) if select is None else set(select)
        report = RunReport(published={t: False for t in LAYERS})
        st = self.store

        metrics = {}
        if BRONZE in want:
            src = without_erased(read_source(self.spark, self.source), KEY, remembered(st))
            kept, obs = apply_rules(audit(src, self.clock, self.today), BRONZE_RULES, "sales_bronze")
            st.publish(BRONZE, st.stage(BRONZE, kept, partition_by=["load_date"]))
            report.published[BRONZE] = True
            metrics[BRONZE] = observed_metrics(obs, BRONZE_RULES)
        bronze_df = st.read(BRONZE)
        if bronze_df is None:
            self._record(report, metrics)
            return report

        gold = {DIM1, DIM2, COUNTRY, VIEW} & want

        # Rejects and silver both read the stored bronze, so they run side by side.
        def do_rejects() -> None:
            if REJECTS in want:
                st.publish(REJECTS, st.stage(REJECTS, rejects(bronze_df)))
                report.published[REJECTS] = True

        def do_silver() -> int | None:
            if SILVER not in want:
                return None
            kept, obs = apply_rules(silver_candidates(bronze_df), SILVER_RULES, "sales_silver")
            version = st.stage(SILVER, kept)
            metrics[SILVER] = observed_metrics(obs, SILVER_RULES)
            return version

        _, silver_version = together(do_rejects, do_silver)
        if silver_version is not None:
            try:
                raise_on_failure(SILVER, metrics[SILVER])
            except ExpectationFailed as e:
                report.failure = e
                self._record(report, metrics)
                return report
            st.publish(SILVER, silver_version)
            report.published[SILVER] = True
        self._record(report, metrics)
        silver_df = st.read(SILVER)
        if silver_df is None or not gold:
            return report

        # Gold layers are staged side by side and published together.
        prev_log = st.read(DIM2_LOG)

        # Dimensions are stored in buckets of customers, and only those with changes are written.
        def do_dim1() -> dict[str, int]:
            if full_refresh and prev_log is not None:
                changes = prev_log.select(*silver_df.columns).unionByName(silver_df)
                return {DIM1: st.stage(DIM1, dim_type1(changes, None, self.clock))}
            changes = newer_changes(silver_df, [KEY], SEQUENCE, st.read(DIM1))
            return {DIM1: st.stage_changes(DIM1, changes, [KEY], lambda old, new: dim_type1(new, old, self.clock))}

        def do_dim2() -> dict[str, int]:
            if full_refresh:
                log, history = dim_type2(silver_df, prev_log)
                return {DIM2_LOG: st.stage(DIM2_LOG, log), DIM2: st.stage(DIM2, history)}
            new = unlogged_changes(silver_df, prev_log, [KEY, *SEQUENCE, *TRACKED])
            new = Scratch(self.spark, "sales-changes").save(new, "new")  # read several times, while the log changes
            log = st.touched(DIM2_LOG, new, [KEY])
            return {DIM2_LOG: st.stage_changes(DIM2_LOG, new, [KEY], lambda old, new: new if old is None else old.unionByName(new)),
                    DIM2: st.stage_changes(DIM2, new, [KEY], lambda old, new: dim_type2(new, log, old)[1])}

        def do_country() -> dict[str, int]:
            out = {}
            if COUNTRY in gold:
                out[COUNTRY] = st.stage(COUNTRY, gold_country_sales(silver_df))
            if VIEW in gold:
                country = (self.spark.read.parquet(st.path(COUNTRY, out[COUNTRY])) if COUNTRY in out
                           else st.read(COUNTRY))
                out[VIEW] = refresh_view(st, VIEW, VIEW_SQL, {COUNTRY: country}, publish=False)
            return out

        steps = [step for step, needed in ((do_dim1, DIM1 in gold), (do_dim2, DIM2 in gold),
                                           (do_country, bool(gold & {COUNTRY, VIEW}))) if needed]
        staged = {t: v for part in together(*steps) for t, v in part.items()}
        st.publish_all(staged)
        for t in staged:
            if t in report.published:
                report.published[t] = True
        return report

    def erase(self, keys: DataFrame) -> list[tuple[str, int, int]]:
        """Erase the people with these ``keys`` from every table, and keep them out of later runs.

        Returns the rows erased and left per layer with keys, 0 for those
        never published. Earlier versions can't be read afterwards. See
        :mod:`strata.operators.erasure` for how keys match.
        """
        st, erased = self.store, remember(self.store, keys)
        layers = (BRONZE, REJECTS, SILVER, DIM1, DIM2)
        rows, counts = remaining(st, (*layers, DIM2_LOG), KEY, erased)
        if SILVER in rows:
            country = gold_country_sales(rows[SILVER])
            rows |= {t: df for t, df in ((COUNTRY, country), (VIEW, materialized_view(self.spark, country))) if st.current(t)}
        st.replace(rows, {BRONZE: ["load_date"]}, "erasure", forget=(*LAYERS, DIM2_LOG))
        st.remove(st.unreachable((*LAYERS, DIM2_LOG)))
        return counts[:len(layers)]

    def rule_history(self) -> DataFrame:
        """Per-rule counts recorded by every run against this store, oldest first."""
        schema = ("table string, rule string, action string, passed bigint, failed bigint, "
                  "recorded_at timestamp")
        return (self.spark.read.schema(schema).json(f"{self.store.root}/_rule_metrics")
                .orderBy("recorded_at", "table", "rule"))

    def layer_counts(self) -> DataFrame:
        """``(layer, row_count)`` of each layer's published version; 0 if none."""
        parts = []
        for t in LAYERS:
            df = self.store.read(t)
            parts.append(row_count(df, t) if df is not None else
                         self.spark.createDataFrame([(t, 0)], "layer string, row_count bigint"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _flags(spark: SparkSession, flags: dict[str, bool], column: str) -> DataFrame:
    return spark.createDataFrame(list(flags.items()), f"layer string, {column} boolean")


# -- jobs over a folder holding the sales table ---------------------------------

def sales_bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of the sales table (audit columns added, bad keys and countries dropped)."""
    return bronze(read_source(spark, source_path(folder)))


def sales_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected bronze rows with their reason."""
    return rejects(sales_bronze_load(spark, folder))


def sales_silver_table(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows: latest per customer, cleansed, flagged, valid country."""
    return silver(silver_candidates(sales_bronze_load(spark, folder)))


def sales_silver_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the four silver rules on the latest row per customer."""
    return silver_rule_report(silver_candidates(sales_bronze_load(spark, folder)))


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count per sales layer: source, bronze, rejects, silver candidates, silver.

    Two passes: one aggregate over the source counts the source, bronze and
    reject rows together; one over the latest row per customer counts the
    candidates and those that survive the drop rule.
    """
    src = read_source(spark, source_path(folder))
    in_bronze = F.lit(True)
    for r in BRONZE_RULES:
        in_bronze = in_bronze & r.passes()
    _, rejected = reject_flags(reject_reasons())
    per_row = flagged(audit(src), trim_name=False)
    first = per_row.agg(
        F.count(F.lit(1)).alias("source"),
        F.count_if(in_bronze).alias("bronze"),
        F.count_if(in_bronze & rejected).alias("rejects"))
    kept = F.lit(True)
    for r in SILVER_RULES:
        if r.action == "drop":
            kept = kept & r.passes()
    second = silver_candidates(bronze(src)).agg(
        F.count(F.lit(1)).alias("silver_candidates"), F.count_if(kept).alias("silver"))

    def as_rows(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("layer"), F.col(n).cast("bigint").alias("row_count")) for n in names])))

    return as_rows(first, ["source", "bronze", "rejects"]).unionByName(
        as_rows(second, ["silver_candidates", "silver"]))


def sales_dim_type1(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 dimension built from the silver rows of one run."""
    return dim_type1(sales_silver_table(spark, folder))


def sales_dim_type2(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 dimension built from the silver rows of one run."""
    return dim_type2(sales_silver_table(spark, folder))[1]


def sales_country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Country totals over the silver rows."""
    return gold_country_sales(sales_silver_table(spark, folder))


def sales_countries_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The stored view's rows, largest total first."""
    return countries_by_sales(materialized_view(spark, sales_country_sales(spark, folder)))


def sales_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """One full sales run from empty outputs: per layer, published or not, and row count."""
    store = TableStore.create(spark, run_folder(spark, "sales"))
    report = SalesFlow(spark, store, source_path(folder)).run()
    counts = SalesFlow(spark, store, source_path(folder)).layer_counts()
    return _flags(spark, report.published, "published").join(counts, "layer") \
        .select("layer", "published", "row_count")


def selected_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """After a daily run, refresh only bronze and rejects; report every layer."""
    store = TableStore.create(spark, run_folder(spark, "sales"))
    flow = SalesFlow(spark, store, source_path(folder))
    flow.run()
    report = flow.run(select={BRONZE, REJECTS})
    refreshed = {t: t in {BRONZE, REJECTS} and report.published[t] for t in LAYERS}
    return _flags(spark, refreshed, "refreshed").join(flow.layer_counts(), "layer") \
        .select("layer", "refreshed", "row_count")


# The sales record as the bronze layer expects it: eight nullable columns.
SALES_RECORD = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("sales_amount", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
])


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column of the sales table, from one aggregate."""
    return count_nulls(spark.read.parquet(source_path(folder)))


def schema_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Each required sales column with the type found in the table and whether it conforms."""
    found = {f.name: f.dataType.simpleString() for f in spark.read.parquet(source_path(folder)).schema}
    rows = [(f.name, f.dataType.simpleString(), found.get(f.name),
             found.get(f.name) == f.dataType.simpleString()) for f in SALES_RECORD.fields]
    return spark.createDataFrame(
        rows, "column_name string, expected_type string, found_type string, conforms boolean")


def late_arrivals(spark: SparkSession, folder: str, late_days: int = 30) -> DataFrame:
    """Per delivery month: rows delivered, rows delivered more than ``late_days`` after their
    change, and the longest delay in days."""
    src = spark.read.parquet(source_path(folder))
    delay_days = (F.unix_micros("extracted_at") - F.unix_micros("updated_at")) / F.lit(86_400_000_000)
    # Months are calendar months in UTC, whatever the session's time zone.
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    utc_wall = F.to_utc_timestamp(F.col("extracted_at"), session_tz)
    return (src.groupBy(F.date_trunc("month", utc_wall).cast("date").alias("delivery_month"))
            .agg(F.count(F.lit(1)).alias("rows_delivered"),
                 F.count_if(delay_days > late_days).alias("rows_late"),
                 F.max(F.floor(delay_days)).cast("bigint").alias("max_delay_days")))
