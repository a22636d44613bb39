"""Mix the sources of a corpus to target weights, measured in words.

Each source has a budget. Its documents are put in a random but repeatable
order, the hash of their ids, and taken until the budget is used up. If the
budget is larger than the source, the whole source is repeated first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.sinks.scratch import Scratch

#: A source takes part with at most this many times its size.
MOST_EPOCHS = 3
#: Weights of the sources in order of their names; they repeat.
WEIGHTS = (1, 2, 3)
#: About as many documents are ordered together when the place of a cut is looked for.
RANGE_ROWS = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words that white space separates; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def budgets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_EPOCHS) -> DataFrame:
    """``target`` words of each source (source, source_size), which together are all words there are.

    Sources get weights in the order of their names, null last. A source's
    target stops at ``most`` times its size; what is left over goes to the
    others by weight. In the end all targets are the weight times one common
    level, or that limit if it is lower. Both windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sources.withColumn("weight", F.element_at(F.lit(list(weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1))
    rows = rows.withColumn("full", F.col("source_size") * most / F.col("weight"))  # the level from which the limit holds
    by_level = Window.orderBy("full", F.col("source").asc_nulls_last())
    above, every = by_level.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    rows = rows.withColumn("level", (F.sum("source_size").over(every) - F.sum(F.col("source_size") * most).over(by_level) + F.col("source_size") * most)
                           / F.sum("weight").over(above))
    level = F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "level"))).over(every)["level"]
    return rows.withColumn("common", level).select("source", "source_size", F.least(F.col("source_size") * most, F.col("weight") * F.col("common")).alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_EPOCHS) -> DataFrame:
    """How many words the mix takes from each document of ``docs`` (doc_id, source, size and others).

    Adds ``source_size``, ``target`` (the source's, see :func:`budgets`) and
    ``taken``: the document's size times the full rounds through its source,
    plus its part in the last round. There, documents come whole until the
    budget ends, in most cases within one document. Documents whose ids have
    equal hashes, like rows that repeat an id, share such a part by size.

    Prefix sums of the sizes find that place without sorting a source in one
    task: first over ranges of the hash, then within the one range it is in.
    """
    n = docs.count()
    bits = max(0, (n // RANGE_ROWS).bit_length())
    order = F.xxhash64("doc_id", F.lit("mix"))
    sizes = docs.select(F.col("source"), F.col("size"), order.alias("at"), (F.shiftright(order, 64 - bits) if bits else F.lit(0)).alias("range"))
    ranges = sizes.groupBy("source", "range").agg(F.sum("size").alias("size"))
    goal = (budgets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
            .withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0))
            .withColumn("rest", F.round("target").cast("long") - F.col("rounds") * F.col("source_size")))

    def cut(parts: DataFrame, by: str) -> DataFrame:
        """The one part of each source in which its running sum reaches ``rest``, with what remains for it."""
        before = F.sum("size").over(Window.partitionBy("source").orderBy(by)) - F.col("size")
        return parts.withColumn("rest", F.col("rest") - before).where("rest > 0 and rest <= size")

    def of_source(rows: DataFrame, small: DataFrame, *more: str) -> DataFrame:
        small = small.withColumnsRenamed({c: f"_{c}" for c in ("source", *more)})
        same = rows["source"].eqNullSafe(small["_source"])
        for c in more:
            same = same & (rows[c] == small[f"_{c}"])
        return rows.join(small, same, "left").drop("_source", *[f"_{c}" for c in more])

    n_sources = goal.count()
    last = cut(of_source(ranges, broadcast_if_small(goal.select("source", "rest"), n_sources)), "range").select("source", "range", "rest")
    near = of_source(sizes, broadcast_if_small(last, n_sources), "range").where("rest is not null")
    ends = cut(near.groupBy("source", "at", "rest").agg(F.sum("size").alias("size")), "at")
    goal = of_source(goal.drop("rest"), ends.select("source", F.col("at").alias("_end"), F.col("rest").alias("_part"), F.col("size").alias("_tied")))
    taken = F.col("rounds") * F.col("size") + (
        F.when(order < F.col("_end"), F.col("size"))
        .when(order == F.col("_end"), F.floor(F.col("_part") * F.col("size") / F.col("_tied"))).otherwise(0))
    return (of_source(docs, broadcast_if_small(goal, n_sources)).withColumn("taken", taken.cast("long"))
            .drop("rounds", "_end", "_part", "_tied"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_EPOCHS) -> DataFrame:
    """The documents of the mix, with their own columns.

    A document that is taken more than once gives as many rows. Where a
    source's budget ends inside a document, its text ends there too. Documents
    without words have no part in a mix.
    """
    names = [f"c{k}" for k in range(len(docs.columns))]  # no clash with the new columns
    text, doc_id, source = (names[docs.columns.index(c)] for c in ("text", "doc_id", "source"))
    rows = docs.toDF(*names).withColumns({"doc_id": F.col(doc_id), "source": F.col(source), "size": word_count(F.col(text))})
    rows = mix(rows, weights, most).where("taken > 0")
    words = F.when(F.col("copy") * F.col("size") > F.col("taken"), F.col("taken") % F.col("size"))
    begun = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), F.coalesce(words, F.lit(0)).cast("int")), "")
    return (rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))))
            .withColumn(text, F.when(words.isNull(), F.col(text)).otherwise(begun)).select(*names).toDF(*docs.columns))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from each document when the sources are mixed to their weights."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(Scratch(spark, "mixing").save(docs, "sizes")).select("doc_id", "size", "source_size", "target", "taken")
