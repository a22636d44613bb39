"""Rule jobs: warn, fail and a scorecard of every named rule of both flows.

Warn and fail rules run where the rows are written, so their counts come
from the same pass (``observe``); nothing is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.cleanse import matches_whole
from strata.functions.patterns import EMAIL_PATTERN, VALID_COUNTRIES
from strata.operators.quality import (
    ExpectationFailed,
    Rule,
    apply_rules,
    metrics_frame,
    observed_metrics,
    raise_on_failure,
    rule_counts,
)
from strata.plans import contact, sales
from strata.session import run_folder
from strata.sinks.store import TableStore

# Warning rules over raw sales rows; each rule cleans the value it looks at.
SALES_WARNINGS = (
    Rule("has_customer_name", "customer_name IS NOT NULL", "warn"),
    Rule("positive_sales", "sales_amount >= 0", "warn"),
    Rule("valid_email_format", lambda: matches_whole(F.trim("email"), EMAIL_PATTERN), "warn"),
    Rule("valid_country_code", lambda: F.upper(F.trim("country")).isin(*VALID_COUNTRIES), "warn"),
)
POSITIVE_SALES = SALES_WARNINGS[1]
EMAIL_MUST_PASS = Rule("valid_email_format", lambda: matches_whole(F.trim("email"), EMAIL_PATTERN), "fail")

FAIL_REPORT_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType(), False),
    T.StructField("checked", T.LongType(), False),
    T.StructField("failed", T.LongType(), False),
    T.StructField("published", T.BooleanType(), False),
])


def write_with_rules(store: TableStore, table: str, df: DataFrame, rules) -> list[tuple[str, str, int, int]]:
    """Write ``df`` through ``rules`` and publish it unless a fail rule is violated.

    Rows violating a drop rule are left out; warn rules only count. The rows
    are staged as a new version first and the counts are observed during
    that write. On a fail-rule violation the staged version is never
    published, the previous version stays current, and
    :class:`ExpectationFailed` is raised with the counts.
    """
    kept, obs = apply_rules(df, rules, f"{table}_rules")
    version = store.stage(table, kept)
    metrics = observed_metrics(obs, rules)
    raise_on_failure(table, metrics)
    store.publish(table, version)
    return metrics


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore.create(spark, run_folder(spark, job))


def _source(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(sales.source_path(folder))


def expect_warn(spark: SparkSession, folder: str) -> DataFrame:
    """Pass every sales row through and count positive_sales violations."""
    metrics = write_with_rules(_store(spark, "expect"), "sales_checked", _source(spark, folder),
                               [POSITIVE_SALES])
    return metrics_frame(spark, metrics)


def expect_all_warn(spark: SparkSession, folder: str) -> DataFrame:
    """Pass every sales row through and count violations of each warning rule."""
    metrics = write_with_rules(_store(spark, "expect"), "sales_checked", _source(spark, folder),
                               SALES_WARNINGS)
    return metrics_frame(spark, metrics)


def expect_fail(spark: SparkSession, folder: str) -> DataFrame:
    """Check the email rule with the fail action; publish only when nothing fails."""
    store = _store(spark, "expect")
    try:
        metrics = write_with_rules(store, "sales_checked", _source(spark, folder), [EMAIL_MUST_PASS])
        published = True
    except ExpectationFailed as e:
        metrics, published = e.metrics, False
    (rule, _, passed, failed), = metrics
    return spark.createDataFrame([(rule, passed + failed, failed, published)], FAIL_REPORT_SCHEMA)


def rule_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """All ten named rules of both flows, each on the rows it sees in its flow."""
    c_src = spark.read.parquet(f"{folder.rstrip('/')}/{contact.SOURCE}.parquet")
    s_src = sales.read_source(spark, sales.source_path(folder))
    s_bronze = sales.bronze(s_src)
    parts = {
        "contact_bronze": rule_counts(c_src, contact.BRONZE_RULES),
        "contact_silver": rule_counts(contact.silver_candidates(contact.bronze(c_src)), contact.SILVER_RULES),
        "sales_bronze": rule_counts(s_src, sales.BRONZE_RULES),
        "sales_silver": rule_counts(sales.silver_candidates(s_bronze), sales.SILVER_RULES),
    }
    out = None
    for name, df in parts.items():
        df = df.select(F.lit(name).alias("dataset"), "rule", "action", "passed", "failed")
        out = df if out is None else out.unionByName(df)
    return out
