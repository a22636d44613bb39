"""Find credentials in every version of every document, scanning each text once.

Texts are addressed by their SHA-256. A ledger in the shared folder remembers
which texts were scanned by which version of which rule, and what was found. A
run scans only texts and rule versions that aren't in it yet, then joins the
findings to all documents that have those texts.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sinks.scratch import Scratch

#: Matches of a text whose places are added up together.
GROUP = 256
LEDGER = "blob string, rules array<string>, spans array<struct<rule: string, start: bigint, past: bigint>>"


class Rule(NamedTuple):
    """A pattern, whose matches count if the given group has enough characters. Change ``version`` with any of it."""

    name: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def id(self) -> str:
        return f"{self.name}@{self.version}"


ASSIGN = Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8)
ACCESS = Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16)
HEX = Rule("hex", r"[0-9a-f]{32,}", 0, 32)
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1)
SIGNED_TOKEN = Rule("signed_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1)
#: In the order in which findings at one place are listed.
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY, SIGNED_TOKEN)


def matches(text: Column, rule: Rule) -> Column:
    """Places of the leftmost matches that don't overlap, in characters; those with too few in the group are left out.

    What stands between the matches gives their places. They are added up in
    groups of ``GROUP`` matches, and then each group is moved to its own place:
    one list growing match by match would be copied at every match.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
                         F.split(text, rule.pattern, -1).alias("before"))
    sizes = F.transform(found, lambda x: F.struct(
        F.length(x["before"]).cast("long").alias("gap"), F.coalesce(F.length(x["match"]), F.lit(0)).cast("long").alias("size"),
        (F.coalesce(F.length(x["value"]), F.lit(-1)) >= rule.least).alias("counts")))
    none = F.expr("cast(array() as array<struct<rule: string, start: bigint, past: bigint>>)")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        past = start + x["size"]
        span = F.array(F.struct(F.lit(rule.id).alias("rule"), start.alias("start"), past.alias("past")))
        return F.struct(past.alias("at"), F.when(x["counts"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def grouped(all_sizes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_sizes), F.lit(GROUP))
        return F.transform(starts, lambda k: F.aggregate(F.slice(all_sizes, k, GROUP), F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), step))

    def placed(groups: Column) -> Column:
        ends = F.aggregate(groups, F.array(F.lit(0).cast("long")), lambda ends, g: F.concat(ends, F.array(F.element_at(ends, -1) + g["at"])))
        return _bound(ends, lambda ends: F.flatten(F.transform(groups, lambda g, k: _moved(g["spans"], F.get(ends, k)))))

    return F.when(text.rlike(rule.pattern), _bound(_bound(sizes, grouped), placed)).otherwise(none)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _moved(spans: Column, by: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["rule"].alias("rule"), (s["start"] + by).alias("start"), (s["past"] + by).alias("past")))


def _ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def update_ledger(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger doesn't know of ``texts`` (blob, text), add it there, and return the whole ledger."""
    spark, ids = texts.sparkSession, F.array(*[F.lit(r.id) for r in rules])
    known = _ledger(spark, ledger)
    if known is None:
        new = texts.withColumn("rules", ids)
    else:
        done = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        new = (texts.join(done, "blob", "left").withColumn("rules", F.array_except(ids, F.coalesce("done", F.array().cast("array<string>"))))
               .where(F.size("rules") > 0).drop("done"))
    spans = F.concat(*[F.when(F.array_contains("rules", r.id), matches(F.col("text"), r)).otherwise(F.expr("cast(array() as array<struct<rule: string, start: bigint, past: bigint>>)")) for r in rules])
    new.dropDuplicates(["blob"]).select("blob", "rules", spans.alias("spans")).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str, keep: list[str], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The columns ``keep`` of each row with its ``blob`` and the secrets in its text, as ``spans``.

    Spans are ordered by start, then by the order of ``rules``. A null text is
    an empty one. Findings of older rule versions aren't returned. New columns
    replace kept ones of the same name.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c in keep and c not in ("blob", "spans")], F.sha2(text, 256).alias("blob"))
    found = update_ledger(docs.select(F.sha2(text, 256).alias("blob"), text.alias("text")), ledger, rules)
    ids = F.array(*[F.lit(r.id) for r in rules])
    found = (found.where(F.size("spans") > 0).select("blob", F.explode("spans").alias("span")).where(F.array_contains(ids, F.col("span.rule")))
             .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("span.start", F.array_position(ids, F.col("span.rule")).alias("number"), "span.past"))).alias("found")))
    names = F.array(*[F.lit(r.name) for r in rules])
    spans = F.transform("found", lambda s: F.struct(F.element_at(names, s["number"].cast("int")).alias("kind"), s["start"].alias("start"), s["past"].alias("past")))
    return (rows.join(found, "blob", "left").withColumn("spans", F.coalesce(spans, F.expr("cast(array() as array<struct<kind: string, start: bigint, past: bigint>>)")))
            .select(*rows.columns, "spans"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, by a first run with a new ledger."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_secrets(docs, f"{Scratch(spark, 'secrets').folder}/ledger", ["doc_id"])
    base = [r.name for r in (ASSIGN, ACCESS, HEX)]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["past"])), ",")
    n = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(n, base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
