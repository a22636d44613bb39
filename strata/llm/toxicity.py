"""Score documents for toxicity and point to the sentences that cause it.

Labels say whether a document is toxic, not which sentence. Each document is
therefore a bag of sentences: a sentence is toxic with a probability that
depends on its words, and a document is toxic if any of its sentences is
(noisy-or). The sentence model is trained through that rule from the document
labels alone, and afterwards shows which sentences raised the score.

Length alone is no evidence. Sentences without any telling word therefore add
nothing, a sentence that a document repeats counts once, and the tiny chances of
many harmless sentences don't add up to a toxic document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.texts import add_from_text, by_size, text_bytes
from strata.llm.words import find_words
from strata.operators.joins import broadcast_if_small

#: The model is fitted on at most about this many labelled texts and text bytes, picked by the hash of the text.
TRAINING_TEXTS, TRAINING_BYTES = 20_000, 64_000_000
#: Text bytes whose words are held at once while fitting.
FIT_BYTES = 2_000_000
#: Words are also seen by their first bytes, which gives inflected forms of one stem something in common.
STEMS = (3, 4, 5, 6, 8)
#: A document is called toxic from this score on.
TOXIC_FROM = 0.3
#: A word or stem enters the model if this many toxic training texts have it, and it is this much likelier there.
LEAST_TEXTS, LEAST_LIFT = 5, 4.0
#: Sentences less likely to be toxic than this add nothing to a document's score.
LEAST_CHANCE = 0.02
_SENTENCE_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))

SCORED = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("sentences", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("past", T.LongType()), T.StructField("score", T.DoubleType())]))),
])
_SENTENCES = pa.list_(pa.struct([("start", pa.int64()), ("past", pa.int64()), ("score", pa.float64())]))


class Model(NamedTuple):
    """Sorted word and stem hashes with their weights, and the weight that every sentence with any of them has."""

    feature: np.ndarray
    weight: np.ndarray
    base: float


class Bags(NamedTuple):
    """Sentences by text, and the features that occur in them (``of``: the sentence's number, ``which``: the feature's)."""

    text: np.ndarray
    start: np.ndarray
    past: np.ndarray
    of: np.ndarray
    which: np.ndarray


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and stems (a row for each kind), the words' texts, and their first and past-the-end bytes."""
    data, bounds = text_bytes(texts)
    found = find_words(data, bounds, STEMS)
    return np.vstack([found.hash[None], found.prefix]), np.repeat(np.arange(len(texts)), np.diff(found.first)), found.start, found.end


def _among(hashes: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``hashes`` has one of the sorted features, and which."""
    if not len(feature):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.uint64((1 << 20) - 1)
    maybe = np.zeros(1 << 20, bool)
    maybe[feature & low] = True
    at = np.flatnonzero(maybe[hashes & low])
    which = np.minimum(np.searchsorted(feature, hashes[at]), len(feature) - 1)
    right = feature[which] == hashes[at]
    return at[right], which[right]


def read_bags(texts: pa.Array, feature: np.ndarray) -> Bags:
    """The sentences of each text that have words."""
    hashes, text, first, past = _features(texts)
    data, _ = text_bytes(texts)
    ends = np.cumsum(_SENTENCE_ENDS[data], dtype=np.int32)
    new = np.ones(len(text), bool)
    if len(text):
        new[1:] = (np.diff(text) != 0) | (np.diff(ends[first]) != 0)
    opens = np.flatnonzero(new)
    sentence = np.cumsum(new) - 1
    at, which = _among(hashes.reshape(-1), feature)
    return Bags(text[opens], first[opens], past[np.append(opens[1:], len(text)) - 1] if len(text) else past, sentence[at % max(1, len(text))], which)


def telling(bags: Bags, feature: np.ndarray) -> np.ndarray:
    """The sentences with features, the first of each text's sentences that have the same ones."""
    some = np.unique(bags.of)
    alike = np.bincount(bags.of, np.sqrt(feature.astype(float))[bags.which], len(bags.text))[some]
    order = np.lexsort((alike, bags.text[some]))  # stable, so the first one in the text comes first
    text, alike = bags.text[some][order], alike[order]
    new = np.ones(len(some), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(alike) != 0)
    return np.sort(some[order[new]])


def choose_features(texts: list[pa.Array], toxic: np.ndarray) -> np.ndarray:
    """Words and stems that are common in toxic texts and rare in others."""
    bad, at = [], 0
    for part in texts:
        bad.append(_per_text(part.filter(pa.array(toxic[at:at + len(part)]))))
        at += len(part)
    feature, where = np.unique(np.concatenate([x[0] for x in bad]), return_inverse=True)
    counts = np.bincount(where, np.concatenate([x[1] for x in bad]), len(feature))
    feature, counts = feature[counts >= LEAST_TEXTS], counts[counts >= LEAST_TEXTS]
    others, at = np.zeros(len(feature)), 0
    for part in texts:
        names, n = _per_text(part.filter(pa.array(~toxic[at:at + len(part)])))
        found, which = _among(names, feature)
        others[which] += n[found]
        at += len(part)
    lift = counts / max(1, toxic.sum()) / ((others + 0.5) / max(1, (~toxic).sum()))
    return feature[lift >= LEAST_LIFT]


def _per_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every word and stem in ``texts``, and how many texts have it."""
    hashes, text, _, _ = _features(texts)
    hashes, text = hashes.reshape(-1), np.tile(text, len(STEMS) + 1)
    once = np.unique(hashes * np.uint64(0x9E3779B97F4A7C15) + text.astype(np.uint64), return_index=True)[1]
    return np.unique(hashes[once][hashes[once] != 0], return_counts=True)


def fit(texts: pa.ChunkedArray, toxic: np.ndarray, steps: int = 400, rate: float = 0.05, shrink: float = 2e-6) -> Model:
    """Train the sentence model from document labels by gradient descent (Adam) on the noisy-or likelihood."""
    parts = [part.column(0) for chunk in texts.chunks for part in by_size(pa.RecordBatch.from_arrays([chunk], ["text"]), FIT_BYTES)]
    if not toxic.any() or toxic.all():
        return Model(np.zeros(0, np.uint64), np.zeros(0), 30.0 if len(toxic) and toxic.all() else -30.0)
    feature = choose_features(parts, toxic)
    text, of, which, n_texts, n_sentences = [], [], [], 0, 0
    for part in parts:
        bags = read_bags(part, feature)
        kept = telling(bags, feature)
        place = np.full(len(bags.text), -1)
        place[kept] = np.arange(len(kept)) + n_sentences
        text.append(bags.text[kept] + n_texts)
        of.append(place[bags.of][place[bags.of] >= 0])
        which.append(bags.which[place[bags.of] >= 0])
        n_texts, n_sentences = n_texts + len(part), n_sentences + len(kept)
    text, of, which = map(np.concatenate, (text, of, which))
    value = np.append(np.zeros(len(feature)), -8.0)
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        z = np.bincount(of, value[which], n_sentences) + value[-1]
        none = np.bincount(text, np.logaddexp(0, z), n_texts)  # -log P(no toxic sentence)
        slope = np.where(toxic, -1 / np.expm1(np.clip(none, 1e-6, 500)), 1.0)
        pull = slope[text] / (1 + np.exp(-np.clip(z, -500, 500)))
        g = np.append(np.bincount(which, pull[of], len(feature)), pull.sum()) / n_texts
        g[:-1] += shrink * value[:-1]
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(feature, value[:-1], float(value[-1]))


def score_texts(texts: pa.Array, model: Model, from_score: float = TOXIC_FROM) -> list[pa.Array]:
    """What :func:`score` adds, for some texts."""
    bags = read_bags(texts, model.feature)
    z = np.bincount(bags.of, model.weight[bags.which], len(bags.text)) + model.base
    alone = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
    # A model without features knows but one answer, for every text with words.
    counted = telling(bags, model.feature) if len(model.feature) else np.arange(len(bags.text))
    counted = counted[alone[counted] >= LEAST_CHANCE]
    none = np.bincount(bags.text[counted], np.logaddexp(0, z[counted]), len(texts))
    sentences: list[list[dict]] = [[] for _ in range(len(texts))]
    data, bounds = text_bytes(texts)
    bad = np.flatnonzero(alone >= from_score)
    if len(bad):  # places are told in characters
        before = np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int32))
        begin = before[bounds[bags.text[bad]]]
        for t, s, e, p in zip(bags.text[bad].tolist(), (before[bags.start[bad]] - begin).tolist(), (before[bags.past[bad]] - begin).tolist(), alone[bad].tolist(), strict=True):
            sentences[t].append({"start": s, "past": e, "score": p})
    return [pa.array(-np.expm1(-none)), pa.array(sentences, _SENTENCES)]


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on labelled documents: ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1).

    Equal texts count once, with the label that most of them have. Rows
    without text or label are left out. If there are more than
    ``TRAINING_TEXTS`` texts or ``TRAINING_BYTES`` bytes, a part of that size
    is picked by the hash of the text; texts of over 1 MB aren't used.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = (docs.select("doc_id", "text").where("length(text) > 0 and octet_length(text) <= 1000000")
            .join(broadcast_if_small(known), "doc_id").withColumn("pick", F.pmod(F.xxhash64("text"), F.lit(1_000_000))))
    n, size = rows.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    part = min(1.0, TRAINING_TEXTS / max(1, n), TRAINING_BYTES / max(1, size or 0))
    picked = (rows.where(F.col("pick") < part * 1_000_000).groupBy("text").agg((F.avg("toxic") >= 0.5).alias("toxic"))
              .orderBy("text").toArrow())
    return fit(picked.column("text"), picked.column("toxic").to_numpy().astype(bool))


def score(docs: DataFrame, model: Model, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with each text's ``score`` from 0 to 1, and its toxic ``sentences``.

    Sentences are given as ranges of characters with scores of their own. A
    text without words, empty or null, scores 0. New columns replace kept ones
    of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_from_text(docs, SCORED, lambda texts: score_texts(texts, shared.value), keep, text)


def held_out() -> F.Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on those that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs.where(~held_out()), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs, model, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "sentences")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the limit, with their own columns, by a model trained on those that have labels."""
    model = train(docs.where(~held_out()), labels)
    names = [f"c{k}" for k in range(len(docs.columns))]  # no clash with the new columns
    scored = score(docs.toDF(*names), model, names, names[docs.columns.index("text")])
    return scored.where(F.col("score") < TOXIC_FROM).select(*names).toDF(*docs.columns)
