"""How late deliveries change sales totals after they were reported."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.patterns import VALID_COUNTRIES
from strata.operators.dedup import latest_per_key
from strata.plans import sales


def quarter_ends(first: tuple[int, int], last: tuple[int, int]) -> list[datetime]:
    """Midnight in UTC every three months, from one (year, month) to another."""
    months = range(first[0] * 12 + first[1] - 1, last[0] * 12 + last[1], 3)
    return [datetime(m // 12, m % 12 + 1, 1, tzinfo=timezone.utc) for m in months]


def restated(source: DataFrame, ends: list[datetime]) -> DataFrame:
    """Per quarter end and country: clients and sales as reported then, and as known now.

    The report could count only records delivered before the quarter's end. The
    restated figures count all that were changed before it, however late they
    came. Both are cumulative and take each client's latest record.

    Each client is first reduced to one record for each quarter in which it has
    any, and only those are carried on to later quarter ends.
    """
    every = F.array(*[F.lit(e) for e in ends])
    first_after = lambda time: F.get(F.filter(every, lambda e: e > F.col(time)), F.lit(0))
    view = lambda name, time: F.struct(F.lit(name).alias("view"), first_after(time).alias("quarter_end"))
    rows = source.select(sales.KEY, "country", "sales_amount", *sales.SEQUENCE)
    for r in sales.BRONZE_RULES:
        rows = rows.filter(r.passes())
    rows = rows.select("*", F.inline(F.array(view("reported", "extracted_at"), view("restated", "updated_at")))).filter("quarter_end IS NOT NULL")
    keys = ["view", "quarter_end", sales.KEY]
    rows = latest_per_key(rows, keys, list(sales.SEQUENCE)).withColumn(
        "quarter_end", F.explode(F.filter(every, lambda e: e >= F.col("quarter_end"))))
    silver = latest_per_key(rows, keys, list(sales.SEQUENCE)).withColumn("country", F.upper(F.trim("country")))
    silver = silver.filter(F.col("country").isin(*VALID_COUNTRIES))
    is_reported = F.col("view") == "reported"
    return silver.groupBy("quarter_end", "country").agg(
        F.count_if(is_reported).alias("reported_clients"), F.count_if(~is_reported).alias("restated_clients"),
        F.sum(F.when(is_reported, F.col("sales_amount"))).alias("reported_sales"),
        F.sum(F.when(~is_reported, F.col("sales_amount"))).alias("restated_sales"))


def restated_country_sales(spark: SparkSession, folder: str, first: tuple[int, int] = (2024, 4), last: tuple[int, int] = (2026, 1)) -> DataFrame:
    """Reported and restated totals per country for the quarters that end from ``first`` to ``last``."""
    return restated(spark.read.parquet(sales.source_path(folder)), quarter_ends(first, last))
