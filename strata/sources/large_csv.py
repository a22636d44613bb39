"""CSV files of any size, cut into records by many tasks.

A line break ends a record only outside quotes, and whether a line begins
inside quotes depends on everything before it. Each line therefore says two
things: whether it leaves a quote open if it begins outside quotes, and if it
begins inside. Such answers can be chained, first over the lines of each block
that Spark reads, then over the few blocks of a file. So every block learns how it
begins without any task reading the whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.sinks.scratch import Scratch
from strata.sources.landed_csv import header_names

#: A record with more characters than this in one block is damaged: most likely a quote was never closed.
LONGEST_RECORD = 16_000_000
# From the beginning of a line: whole fields, then one whose quote stays open.
_OPEN = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),)*+"(?:[^"]++|"")*+\z'


def _chain(rows: DataFrame, by: list[str], order: str) -> DataFrame:
    """Add how each row begins if its group begins outside quotes (``outer``) or inside (``inner``): true is inside.

    Rows have ``opens`` and ``stays``, how they end after either beginning. A row for
    which both are equal settles the matter; after it, only rows that turn one into the other count.
    """
    before = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.coalesce(F.sum((F.col("opens") & ~F.col("stays")).cast("int")).over(before), F.lit(0))
    settled = F.last(F.when(F.col("opens") == F.col("stays"), F.struct("opens", "turns")), ignorenulls=True).over(before)
    odd = (F.col("turns") - F.coalesce("settled.turns", F.lit(0))) % 2 == 1
    begins = lambda inside: F.coalesce("settled.opens", F.lit(inside)) != odd
    return rows.withColumn("turns", turns).withColumn("settled", settled).withColumns({"outer": begins(False), "inner": begins(True)}).drop("turns", "settled")


def _after(begins: str) -> Column:
    return F.when(F.col(begins), F.col("stays")).otherwise(F.col("opens"))


def large_records(spark: SparkSession, folder: str, glob: str = "*.csv", longest: int = LONGEST_RECORD) -> DataFrame:
    """The records of all CSV files in ``folder``, as :func:`strata.sources.landed_csv.records` gives them for whole texts.

    In addition, ``cut`` tells records longer than ``longest``, of which only
    parts are kept; :func:`strata.sources.landed_csv.split_records` counts them as
    damaged. Everything after a quote that is never closed belongs to one record.
    """
    scratch, block = Scratch(spark, "large-csv"), ["file_path", "block"]
    lines = (spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).text(folder)
             .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("landed_at"),
                     F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("text"))
             .withColumns({"opens": F.col("text").rlike(_OPEN), "stays": F.concat(F.lit('"'), "text").rlike(_OPEN)}))
    lines = _chain(lines, block, "at")
    # Per block: how it ends, and how many records begin in it, for either beginning.
    ends = lines.groupBy(*block).agg(
        F.max_by(F.struct(_after("outer").alias("opens"), _after("inner").alias("stays")), "at").alias("end"),
        F.count_if(~F.col("outer")).alias("begun_outer"), F.count_if(~F.col("inner")).alias("begun_inner")).select(*block, "end.*", "begun_outer", "begun_inner")
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (_chain(ends, ["file_path"], "block").withColumn("begun", F.when(F.col("outer"), F.col("begun_inner")).otherwise(F.col("begun_outer")))
              .select(*block, F.col("outer").alias("inside"), "begun", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("records_before")))
    blocks = scratch.save(blocks, "blocks")

    so_far = Window.partitionBy(*block).orderBy("at")
    numbered = (lines.join(broadcast_if_small(blocks), block)
                .withColumn("begins", ~F.when(F.col("inside"), F.col("inner")).otherwise(F.col("outer")))
                .withColumn("number", F.col("records_before") + F.sum(F.col("begins").cast("long")).over(so_far)))
    size = F.sum(F.length("text") + 1).over(Window.partitionBy(*block, "number").orderBy("at"))
    kept = (size <= longest) & (F.col("begun") > 0)  # a block in which no record begins lies inside a very long one
    found = (numbered.withColumn("kept", kept).groupBy("file_path", "number")
             .agg(F.max("landed_at").alias("landed_at"), F.array_sort(F.collect_list(F.when(F.col("kept"), F.struct("block", "at", "text")))).alias("lines"),
                  F.max(~F.col("kept")).alias("cut"))
             .select("file_path", "landed_at", "number", F.regexp_replace(F.array_join("lines.text", "\n"), r"\r\z", "").alias("line"), "cut")
             .where("line <> '' or cut"))
    found = scratch.save(found, "records")
    first = found.groupBy("file_path").agg(F.min_by(F.struct("number", "line"), "number").alias("first"))
    return (found.join(broadcast_if_small(first), "file_path").where("number > first.number")
            .select("file_path", "landed_at", header_names(F.col("first.line")).alias("header"),
                    (F.col("number") - F.col("first.number")).alias("line_number"), "line", "cut"))
