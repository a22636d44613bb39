"""Judge URLs by many pattern rules, running only the few that can fit.

Every rule has words that a fitting URL must contain. Rules are indexed by the
word that is rarest among the URLs at hand. The words of a URL fetch the rules
listed under them, and only those rules' regular expressions are run.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small

TOKEN = "[A-Za-z0-9]+"


class Rule(NamedTuple):
    """``text`` is a host and the beginning of a path, like ``example.org/en/``; it holds for subdomains too.

    With ``*`` as host it holds for all hosts, and ``*`` in a path stands for
    anything. Such pattern rules only judge URLs that no rule with a host fits.
    """

    verdict: str
    text: str

    @property
    def pattern(self) -> str:
        host, _, path = self.text.partition("/")
        return "^" + ("[^/]*" if host == "*" else r"(?:[^/]*\.)?" + re.escape(host)) + "/" + "[^?#]*".join(map(re.escape, path.split("*")))

    @property
    def tokens(self) -> list[str]:
        """Words that stand whole in every fitting URL: all but those beside a ``*`` or at the open end."""
        return [m[0] for m in re.finditer(TOKEN, self.text) if self.text[m.end():m.end() + 1] not in ("", "*") and self.text[:m.start()][-1:] != "*"]


#: Rules for the crawl's own hosts, then patterns for pages without prose of their own on any host.
RULES = (
    Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"), Rule("allow", "com/fr/"), Rule("block", "com/de/"),
    Rule("block", "*/*/login/"), Rule("block", "*/*/cart/"), Rule("block", "*/ads/"), Rule("block", "*/*/ads/"),
)
OTHERWISE = "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host, A to Z in lower case, and the path. Both are empty without it."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def index(rules: tuple[Rule, ...], tokens: DataFrame) -> DataFrame:
    """The rules with the one ``token`` each that is rarest in ``tokens``."""
    spark = tokens.sparkSession
    rows = [(r.text, r.verdict, r.pattern, not r.text.startswith("*"), t) for r in rules for t in r.tokens]
    listed = spark.createDataFrame(rows, "rule string, verdict string, pattern string, own boolean, token string")
    counts = tokens.join(F.broadcast(listed.select("token").distinct()), "token").groupBy("token").count()
    return (listed.join(counts, "token", "left").groupBy("rule", "verdict", "pattern", "own")
            .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))


def judge(pages: DataFrame, keep: list[str], rules: tuple[Rule, ...] = RULES, otherwise: str = OTHERWISE) -> DataFrame:
    """The columns ``keep`` with each url's ``host``, ``path``, ``rule``, ``pattern_rule`` and ``verdict``.

    The longest fitting rule with a host wins, then the longest pattern rule;
    the one that didn't decide is null. Of rules with equal text, the first
    verdict by name holds. Every rule needs a whole word. New columns replace
    kept ones of the same name.
    """
    if lost := [r.text for r in rules if not r.tokens]:
        raise ValueError(f"rules without a whole word can't be indexed: {lost}")
    host, path = host_and_path(F.col("url"))
    new = ["host", "path", "rule", "pattern_rule", "verdict"]
    rows = pages.select(*[F.col(f"`{c}`").alias(f"_{c}") for c in pages.columns if c in keep and c not in new], host.alias("host"), path.alias("path"))
    places = rows.select("host", "path").distinct()
    tokens = places.select("host", "path", F.explode(F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN), F.lit(0)))).alias("token"))
    best = (tokens.join(broadcast_if_small(index(rules, tokens), len(rules)), "token").where(F.rlike(F.concat("host", "path"), F.col("pattern")))
            .groupBy("host", "path").agg(F.min_by(F.struct("rule", "own", "verdict"), F.struct(~F.col("own"), -F.length("rule"), "rule", "verdict")).alias("best")))
    return (rows.join(best, ["host", "path"], "left")
            .select(*[F.col(c).alias(c[1:]) for c in rows.columns[:-2]], "host", "path", F.when(F.col("best.own"), F.col("best.rule")).alias("rule"),
                    F.when(~F.col("best.own"), F.col("best.rule")).alias("pattern_rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the crawl may keep each page, by its URL."""
    return judge(spark.read.parquet(f"{sf_dir}/pages.parquet"), ["page_id"])
