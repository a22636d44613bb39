"""Tell what each quality filter of a corpus does alone, in any order, and beside the others.

Which filters a document fails is a bit mask, so all documents fall into a few
cells: one per part of the corpus and mask. One pass over the texts counts
them. Everything else follows from the cells. A walk through all sets of
filters in Gray-code order switches one filter on or off at a time; each cell
keeps how many active filters it fails, and only cells that begin or cease to
fail any change the number of survivors. The survivors of every set are
stored, and what a filter removes after others is the difference of two sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sinks.scratch import Scratch

WHITE = r"[\x20\x09-\x0D]+"
#: What is counted in each cell: documents, those labelled good, and those labelled toxic.
COUNTS = ("documents", "good", "toxic")
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails the filters A to D; words are what white space separates."""
    words = F.array_remove(F.split(text, WHITE), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column], scratch: Scratch,
                  part: str = "source", text: str = "text") -> DataFrame:
    """Documents by ``part`` and ``mask``, whose bit k is set if filter k fails. The last bit stands for repeated texts.

    A text fails as repeated if a document with a smaller doc_id has the same
    one, anywhere in ``docs``. A row that repeats a doc_id as well counts as a
    later document, and rows without doc_id as the last. Null texts and parts
    are empty ones. ``labels`` has doc_id, quality and toxic; of several rows
    for a document, one that says 1 decides. Documents without labels are
    neither good nor toxic.

    Repeated texts are found without bringing the copies together: every row is
    first counted as a repeat, then the first row of each text, a minimum that
    is mostly computed before the shuffle, moves to its other cell.
    """
    whole = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias("text"))
    bits = [F.when(fails, F.lit(1 << k)).otherwise(F.lit(0)) for k, fails in enumerate(failures.values())]
    masks = whole.select("doc_id", "part", reduce(lambda a, b: a + b, bits, F.lit(0)).alias("mask"), F.unhex(F.sha2("text", 256)).alias("content"))
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    rows = scratch.save(masks.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]), "masks")

    repeated = 1 << len(failures)
    where = F.struct("part", "mask", "good", "toxic")
    first = rows.groupBy("content").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", where.alias("cell"))).alias("first")).select("first.cell.*")
    moved = first.select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("mask"), F.lit(1).alias("n")), F.struct((F.col("mask") + repeated).alias("mask"), F.lit(-1).alias("n")))).alias("to"))
    every = rows.select("part", "good", "toxic", (F.col("mask") + repeated).alias("mask"), F.lit(1).alias("n"))
    return (every.unionByName(moved.select("part", "good", "toxic", "to.*")).groupBy("part", "mask")
            .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def survivors(mask: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What is left of ``counts`` (one row per cell) under each set of filters, by the set's bits."""
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    failing, active, left = np.zeros(len(mask), np.int64), 0, counts.sum(0)
    states[0] = left
    for turn in range(1, 1 << filters):
        bit = turn & -turn  # the one filter that a Gray code switches in this turn
        active ^= bit
        touched = (mask & bit) != 0
        if active & bit:
            left = left - counts[touched & (failing == 0)].sum(0)
            failing[touched] += 1
        else:
            failing[touched] -= 1
            left = left + counts[touched & (failing == 0)].sum(0)
        states[active] = left
    return states


def _orders(names: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All orders of the filters, and for each order and step the filter's number and the set active before it."""
    orders = list(permutations(range(len(names))))
    which = np.array(orders, np.int64).reshape(len(orders), -1)
    return ["".join(names[k] for k in o) for o in orders], which, np.cumsum(1 << which, axis=1) - (1 << which)


def audit(cells: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step, from the cells of :func:`failure_cells`.

    ``names`` has one letter for each bit of the masks. ``removed`` counts
    documents that the step's filter takes away, ``redundant`` those that fail
    it but were gone before, ``unique_fails`` those that fail no other filter,
    ``good_lost`` and ``toxic_lost`` the labelled ones among the removed, and
    ``shapley`` sums what the filter removes over all orders. No documents give
    no rows.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, which, before = _orders(names)
        columns = [x.split()[0] for x in AUDIT.split(", ")]
        for batch in batches:
            for part, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                mask, counts = np.array([c["mask"] for c in found]), np.array([[c[n] for n in COUNTS] for c in found], np.int64)
                left = survivors(mask, counts, len(names))
                after = left[before | 1 << which]
                gone = left[before] - after
                fails = np.array([counts[(mask >> k & 1) == 1, 0].sum() for k in range(len(names))])[which]
                only = np.array([counts[mask == 1 << k, 0].sum() for k in range(len(names))])[which]
                total = np.bincount(which.reshape(-1), gone[..., 0].reshape(-1), len(names)).astype(np.int64)[which]
                numbers = [after[..., 0], gone[..., 0], fails - gone[..., 0], only, gone[..., 1], gone[..., 2], total]
                steps = np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders))
                yield pa.RecordBatch.from_arrays([
                    pa.array([part] * which.size), pa.array(np.repeat(orders, len(names)).tolist(), pa.string()), pa.array(steps),
                    *[pa.array(x.reshape(-1)) for x in numbers]], names=columns)

    grouped = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("cells"))  # at most one cell per mask
    return grouped.mapInArrow(report, AUDIT)


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How five filters work together on the documents of each source, in all 120 orders."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    failures = text_failures(F.col("text"))
    return audit(failure_cells(docs, labels, failures, Scratch(spark, "filter-audit")), "".join(failures) + "E")
