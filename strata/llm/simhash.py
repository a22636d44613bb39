"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints are cut into blocks of bits. Two fingerprints that differ in at
most d of their bits agree in all blocks but d, so close pairs meet when rows
are grouped by every choice of that many blocks. Only such pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.components import connected_components
from strata.llm.texts import add_from_text
from strata.operators.joins import broadcast_if_small
from strata.sinks.scratch import Scratch

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS, MOST_BITS = 4, 4
#: Blocks that close fingerprints share. More blocks make longer keys, for larger corpora, and more rows.
SHARED_BLOCKS = 3
#: Fingerprints with one key that a task compares with each other; larger groups are linked through points between them.
GROUP = 50_000

FINGERPRINT = T.StructType([T.StructField("fingerprint", T.LongType())])


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: a bit is set if it is in more than half of the shingles' XXH64 values.

    Words are what white space separates; A to Z count as lower case. A text
    of fewer words than a shingle is one shingle, and one without words has
    the fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle + 1)
    starts = np.append(0, ends[:n - 1])
    pieces = zip(starts.tolist(), (ends[len(words) - n:] - 1).tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in pieces], "<u8")
    counts = sum(np.unpackbits(hashes[k:k + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
                 for k in range(0, n, 65_536))
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` with each text's ``fingerprint``, as a signed 64-bit number. A null text counts as empty."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))]

    return add_from_text(docs, FINGERPRINT, compute, keep, text)


def _masks(bits: int) -> list[int]:
    """For every choice of shared blocks, their bits (as signed numbers)."""
    cuts = [64 * k // (bits + SHARED_BLOCKS) for k in range(bits + SHARED_BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [int(np.uint64(sum(c)).astype(np.int64)) for c in combinations(blocks, SHARED_BLOCKS)]


def stars(values: np.ndarray, bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join the same distinct values as all pairs within ``bits`` do, but fewer: one for each value at most."""
    a, b, rest = [], [], values
    while len(rest) > 1:
        root, frontier, rest = rest[:1], rest[:1], rest[1:]
        while len(frontier) and len(rest):
            near = np.zeros(len(rest), bool)
            for k in range(0, len(frontier), step := max(1, 4_000_000 // len(rest))):
                near |= (np.bitwise_count((frontier[k:k + step, None] ^ rest).view(np.uint64)) <= bits).any(0)
            frontier, rest = rest[near], rest[~near]
            a.append(np.repeat(root, len(frontier)))
            b.append(frontier)
    return a, b


def close_links(values: DataFrame, scratch: Scratch, bits: int = MOST_BITS, group: int = GROUP) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values that connect whatever differs by at most ``bits`` bits."""
    masks = _masks(bits)
    keys = values.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "key"))
    shared = keys.groupBy("choice", "key").count().where("count > 1")
    # a merge at every size: there are several shared keys for each fingerprint, too many to send through the driver
    met = scratch.save(keys.join(shared.hint("merge"), ["choice", "key"]), "shared_keys")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for values in batch.column(0):
                new = stars(values.values.to_numpy(), bits)
                a += new[0]
                b += new[1]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    compared = (met.where(F.col("count") <= group).groupBy("choice", "key").agg(F.collect_list("fingerprint").alias("values"))
                .select("values").mapInArrow(link, "a long, b long"))
    return compared.unionByName(_through_midpoints(met.where(F.col("count") > group), masks, bits)).distinct()


def _through_midpoints(crowded: DataFrame, masks: list[int], bits: int) -> DataFrame:
    """The same links for keys with very many fingerprints, without comparing them all.

    Two values within ``bits`` bits have a point between them that is at most
    half as far from either, rounded up for one of them. Each value names all
    such points around it that have its key; who names the same point is
    linked. The work grows with the number of values, not of pairs.
    """
    near, far = bits // 2, bits - bits // 2
    flips = [(k, int(np.uint64(sum(1 << i for i in c)).astype(np.int64))) for k in range(far + 1) for c in combinations(range(64), k)]
    free = F.filter(F.lit([f for _, f in flips]), lambda f: f.bitwiseAND(F.element_at(F.lit(masks), F.col("choice") + 1)) == 0)
    points = (crowded.select("fingerprint", F.explode(free).alias("flip"))
              .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"), F.bit_count("flip").alias("steps")))
    # the value named first is one within the shorter way, so that all links hold
    first = points.where(F.col("steps") <= near).groupBy("point").agg(F.min("fingerprint").alias("a"))
    return points.join(first, "point").where("fingerprint <> a").select("a", F.col("fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, keep: list[str], scratch: Scratch, shingle: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """The columns ``keep`` (doc_id among them), each text's ``fingerprint``, and its group's ``component_id``.

    A group is everything that links between fingerprints connect, and its id
    is the smallest doc_id in it. Equal fingerprints are linked, those of texts
    without words too. A row without doc_id belongs to a group like any other,
    but can't name it: the group's id is null if no row has one.
    """
    rows = scratch.save(fingerprints(docs, keep, shingle=shingle), "fingerprints")
    values = scratch.save(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "values")
    roots = connected_components(close_links(values, scratch, bits), scratch)
    # a root links to itself here, so that its group gets an id like the others
    member = values.join(roots.union(roots.select("root", "root").distinct()), F.col("fingerprint") == F.col("node"), "left")
    member = scratch.save(member.where("root is not null or copies > 1").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "members")
    ids = member.join(member.groupBy("root").agg(F.min("first").alias("component")), "root").select("fingerprint", "component")
    return (rows.join(ids, "fingerprint", "left")
            .select(*[c for c in rows.columns if c != "fingerprint"], "fingerprint", F.coalesce("component", "doc_id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates that it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"], Scratch(spark, "near-duplicates"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all columns.

    Rows that repeat both doc_id and text are one document and stay once. Rows
    without doc_id all stay.
    """
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    found = near_duplicates(docs.select("doc_id", "text", version.alias("version")), ["doc_id", "version"], scratch, shingle, bits)
    found = scratch.save(found.where("doc_id is not null").groupBy("doc_id", "version").agg(F.first("component_id").alias("component_id"), F.count("*").alias("copies")), "found")
    goes = found.where("component_id <> doc_id").select("doc_id", "version")
    kept = docs.withColumn("_version_", version)
    kept = kept.join(broadcast_if_small(goes.withColumnRenamed("version", "_version_")), ["doc_id", "_version_"], "left_anti")
    if not found.where("copies > 1 and component_id = doc_id").isEmpty():
        kept = kept.where("doc_id is null").unionByName(kept.where("doc_id is not null").dropDuplicates(["doc_id", "_version_"]))
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
