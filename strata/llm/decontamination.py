"""Find and remove training documents that repeat passages of a benchmark.

The documents are cut into shards. Each shard's words are put into a suffix
array, in which every suffix of every benchmark item is looked up by binary
search. That gives the longest verbatim match of each suffix and all places
where a passage occurs.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.suffixes import SuffixArray
from strata.llm.texts import add_from_text, text_bytes
from strata.llm.words import find_words
from strata.sinks.scratch import Scratch

#: Consecutive words that make a passage of a benchmark item; a shorter item is one passage.
PASSAGE_WORDS = 10
#: Bytes of benchmark text that one pass over the documents looks for. A larger benchmark takes more passes.
PASS_BYTES = 64_000_000

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("first_word", T.LongType()), T.StructField("past_word", T.LongType())]))),
    T.StructField("longest", T.StructType([
        T.StructField("item_id", T.StringType()), T.StructField("item_word", T.LongType()),
        T.StructField("word", T.LongType()), T.StructField("n_words", T.LongType())])),
])
_LONGEST, _SPAN = (pa.struct([(f.name, pa.string() if isinstance(f.dataType, T.StringType) else pa.int64()) for f in kind.fields])
                   for kind in (FOUND["longest"].dataType, FOUND["spans"].dataType.elementType))


class Items(NamedTuple):
    """Benchmark items: ids, the hashes of all words with a 0 after each item, and for each place its item and how many words follow."""

    ids: list[str | None]
    words: np.ndarray
    item: np.ndarray
    first: np.ndarray
    left: np.ndarray


def read_items(rows: list[tuple[str | None, str | None]]) -> Items:
    """The benchmark items of ``rows`` of item id and text; rows without words are left out."""
    texts = pa.array([text or "" for _, text in rows], pa.large_string())
    data, bounds = text_bytes(texts)
    found = find_words(data, bounds)
    words, first = _with_ends(found.hash, found.first)
    item = np.repeat(np.arange(len(rows)), np.diff(first))
    return Items([None if i is None else str(i) for i, _ in rows], words, item, first[:-1], first[item + 1] - 1 - np.arange(len(words)))


def _with_ends(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with a 0 after each text, and where texts now begin."""
    first = first + np.arange(len(first))
    out = np.zeros(first[-1], np.uint64)
    inside = np.ones(len(out), bool)
    inside[first[1:] - 1] = False
    out[inside] = words
    return out, first


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` up to its ``high``, and which range they come from."""
    size = high - low
    which = np.repeat(np.arange(len(low)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[which], which


def match_shard(texts: pa.Array, items: Items, passage: int = PASSAGE_WORDS) -> list[pa.Array]:
    """What :func:`find_passages` adds, for one shard of texts."""
    found = find_words(*text_bytes(texts))
    words, first = _with_ends(found.hash, found.first)
    array = SuffixArray(words, int(items.left.max(initial=1)))
    patterns = array.ranks(items.words)

    # the longest verbatim match of each suffix of an item stands next to where the suffix would be
    here = np.arange(len(patterns))
    missing = np.append(np.where(patterns < 0, here, len(patterns)), len(patterns))
    known = np.minimum.accumulate(missing[::-1])[::-1][:-1] - here
    size = np.minimum(passage, items.left[items.first[items.item]])  # of a passage that begins here
    begin = np.flatnonzero((known >= size) & (items.left >= size) & (size > 0))
    if len(begin):
        at = array.search(patterns, begin, known[begin])
        near = [array.common(array.order[np.clip(at + d, 0, len(array.order) - 1)], patterns, begin, known[begin]) for d in (-1, 0)]
        begin = begin[np.maximum(*near) >= size[begin]]

    # every place where the passage at the head of such a suffix occurs
    size = size[begin]
    low, high = (array.search(patterns, begin, size, after) for after in (False, True))
    heads, group = np.unique(np.stack([low, size]), axis=1, return_inverse=True)  # items can share passages
    group = group.reshape(-1)
    ends = np.zeros(heads.shape[1], np.int64)
    ends[group] = high
    place, which = _ranges(heads[0], ends)
    place = array.order[place]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, place, 1)
    np.add.at(cover, place + heads[1][which], -1)
    hit = np.cumsum(cover)[:-1] > 0
    running = np.append(0, np.cumsum(hit))

    # items of each text: the passages found there, then the items that hold them
    doc = np.searchsorted(first, place, side="right") - 1
    pairs = np.unique(doc * max(1, heads.shape[1]) + which)
    by_group = np.argsort(group, kind="stable")
    group_ends = np.cumsum(np.bincount(group, minlength=heads.shape[1]))
    group_starts = np.append(0, group_ends[:-1])
    holder, pair = _ranges(group_starts[pairs % max(1, heads.shape[1])], group_ends[pairs % max(1, heads.shape[1])]) if len(pairs) else (pairs, pairs)
    n_items = max(1, len(items.ids))
    named = np.unique((pairs // max(1, heads.shape[1]))[pair] * n_items + items.item[begin[by_group[holder]]])
    item_lists: list[list[str]] = [[] for _ in range(len(texts))]
    for d, i in zip((named // n_items).tolist(), (named % n_items).tolist(), strict=True):
        if items.ids[i] is not None:
            item_lists[d].append(items.ids[i])

    # the longest match of each text, with one item for each passage
    longest: list[dict | None] = [None] * len(texts)
    if len(place):
        source = begin[by_group[group_starts[which]]]
        length = array.common(place, patterns, source, known[source])
        for k in np.lexsort((place, -length, doc))[np.unique(np.sort(doc), return_index=True)[1]].tolist():
            item = items.item[source[k]]
            longest[doc[k]] = {"item_id": items.ids[item], "item_word": int(source[k] - items.first[item]),
                               "word": int(place[k] - first[doc[k]]), "n_words": int(length[k])}
    edge = np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))
    opens, closes = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    of = np.searchsorted(first, opens, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(opens - first[of]), pa.array(closes - first[of])], fields=list(_SPAN))
    return [pa.array(np.diff(found.first)), pa.array(running[first[1:]] - running[first[:-1]]),
            pa.array([sorted(set(x)) for x in item_lists], pa.list_(pa.string())),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32()), spans),
            pa.array(longest, _LONGEST)]


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text",
                  item_id: str = "item_id", passage: int = PASSAGE_WORDS) -> DataFrame:
    """Benchmark passages that occur word for word in each document.

    Returns one row per input row: the columns ``keep``, then

    * ``n_words``: words of the text; ``n_hit``: those inside a passage
    * ``items``: ids of the items with such passages, as text, sorted, each once
    * ``spans``: the hit words as ranges
    * ``longest``: the longest match, with its place in item and text; null without one

    Null and empty texts have no words and no matches. Items without words
    match nothing; an item id that repeats counts as one item; items without
    an id mark words but are not listed. New columns replace kept ones of the
    same name. The benchmark is held in memory in pieces of ``PASS_BYTES``,
    each looked for in a pass of its own.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("id"), F.col("text").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // PASS_BYTES) or 1
    if passes == 1:
        return _one_pass(spark, docs, items, keep, text, passage)
    scratch, part = Scratch(spark, "decontamination"), F.pmod(F.xxhash64("id", "text"), F.lit(passes))
    rows = scratch.save(docs.select(*{*keep, text}).withColumn("_row_", F.expr("uuid()")), "documents")
    found = [scratch.save(_one_pass(spark, rows, items.where(part == k), ["_row_"], text, passage), f"pass_{k}") for k in range(passes)]
    return _joined(rows, found, keep)


def _one_pass(spark: SparkSession, docs: DataFrame, items: DataFrame, keep: list[str], text: str, passage: int) -> DataFrame:
    shared = spark.sparkContext.broadcast(read_items([tuple(r) for r in items.collect()]))
    return add_from_text(docs, FOUND, lambda texts: match_shard(texts, shared.value, passage), keep, text)


def _joined(rows: DataFrame, found: list[DataFrame], keep: list[str]) -> DataFrame:
    """One result from several passes: ranges that overlap become one."""
    every = found[0]
    for other in found[1:]:
        every = every.union(other)
    merged = (every.groupBy("_row_")
              .agg(F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                   F.array_sort(F.flatten(F.collect_list("spans"))).alias("all"),
                   F.max_by("longest", F.col("longest.n_words")).alias("longest"))
              .withColumn("spans", F.expr("""
                  aggregate(all, cast(array() as array<struct<first_word: bigint, past_word: bigint>>), (done, s) ->
                    if(size(done) > 0 and element_at(done, -1).past_word >= s.first_word,
                       concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).first_word as first_word,
                              greatest(element_at(done, -1).past_word, s.past_word) as past_word))),
                       concat(done, array(s))))"""))
              .withColumn("n_hit", F.expr("aggregate(spans, 0L, (n, s) -> n + s.past_word - s.first_word)")))
    kept = [c for c in keep if c not in FOUND.names]
    return rows.select("_row_", *kept).join(merged, "_row_").select(*kept, *FOUND.names)


def decontaminate(docs: DataFrame, benchmark: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """The documents without any benchmark passage, with their own columns."""
    names = [f"c{k}" for k in range(len(docs.columns))]  # no clash with the new columns
    found = find_passages(docs.toDF(*names), benchmark, names, text=names[docs.columns.index("text")], passage=passage)
    return found.where("n_hit = 0").select(*names).toDF(*docs.columns)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark, and which items."""
    found = find_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans", "longest")
