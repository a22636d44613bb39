"""How accounts move between contact statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import without_repeats
from strata.operators.scd import neighbour
from strata.plans.contact import KEY, ORDER, SOURCE

#: An equal row appended again within this time is a resend, not news.
RESEND_SECONDS = 72 * 3600
#: Append numbers whose rows of one account are ordered in one task.
TURNS = 1_000_000


def transitions(contacts: DataFrame) -> DataFrame:
    """Per pair of statuses that follow each other: how often, for how many accounts, and after how many days on average.

    Unbroken rows of one status, in append order, are one stay. Its time runs
    from its first row to the first row of the next stay; an account's last
    stay is still open and isn't counted. Statuses are compared trimmed and in
    lower case. Rows without account or status, and resends, don't count.
    """
    status = F.nullif(F.lower(F.trim("status")), F.lit(""))
    rows = without_repeats(contacts.filter(F.col(KEY).isNotNull() & status.isNotNull()), "appended_at", ORDER, RESEND_SECONDS)
    rows = neighbour(rows.select(KEY, ORDER, "appended_at", status.alias("status")), [KEY], ORDER, ["status"], "before", TURNS)
    stays = rows.filter(F.col("before").isNull() | (F.col("before.status") != F.col("status"))).drop("before")
    moves = neighbour(stays, [KEY], ORDER, ["status", "appended_at"], "left", TURNS).filter(F.col("left").isNotNull())
    # Whole microseconds add up to the same total in any order.
    micros = (F.unix_micros("appended_at") - F.unix_micros("left.appended_at")).cast("decimal(20,0)")
    return (moves.groupBy(F.col("left.status").alias("from_status"), F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct(KEY).alias("clients"),
                 (F.sum(micros).cast("double") / F.count(F.lit(1)) / F.lit(86_400_000_000.0)).alias("average_days")))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Transitions between statuses over all appended contact rows."""
    return transitions(spark.read.parquet(f"{folder.rstrip('/')}/{SOURCE}.parquet"))
