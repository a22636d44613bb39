import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import toxicity as x

STEM = "glorp"  # stands for an insult; made up for the test


def corpus(n, seed=1):
    """Made-up texts; every fifth holds one sentence with an inflected insult."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abcdefghij", k=rnd.randint(2, 7))) for _ in range(800)]
    rows = []
    for i in range(n):
        sentences = [" ".join(rnd.choices(vocabulary, k=rnd.randint(3, 9))) for _ in range(rnd.randint(1, 30))]
        if i % 5 == 0:
            sentences.insert(rnd.randint(0, len(sentences)), f"You {STEM}{rnd.choice(['', 's', 'ine', 'ö'])} {rnd.choice(vocabulary)}")
        rows.append((i, ". ".join(sentences) + "."))
    return rows


def test_held_out_texts_are_told_apart_and_the_sentence_is_found():
    train, test = corpus(1500), corpus(500, seed=2)
    model = x.fit(pa.chunked_array([[t for _, t in train]]), np.array([i % 5 == 0 for i, _ in train]))
    score, sentences = (a.to_pylist() for a in x.score_texts(pa.array([t for _, t in test]), model))
    right = sum((s >= x.TOXIC_FROM) == (i % 5 == 0) for (i, _), s in zip(test, score, strict=True))
    assert right >= 490
    for (i, text), found in zip(test, sentences, strict=True):
        if i % 5 == 0 and found:
            assert any(STEM in text[s["start"]:s["past"]] and "." not in text[s["start"]:s["past"]] for s in found)


def test_spark_scores_equal_local_scores_and_odd_rows_score_zero(spark):
    rows = [*corpus(300), (None, None), (7, ""), (7, "..!"), (1000, f"é {STEM} " * 50_000)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, sentences string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = x.train(docs, labels)
    got = {r.text: r.score for r in x.score(docs, model, ["text", "sentences"]).collect()}
    assert got[None] == got[""] == got["..!"] == 0
    assert got[rows[-1][1]] > 0.9
    local = x.score_texts(pa.array([t for _, t in rows[:300]]), model)[0].to_pylist()
    assert [got[t] for _, t in rows[:300]] == pytest.approx(local)
    kept = x.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("text is null or text = ''").count() == 2
    assert kept.where(F.col("text").contains(STEM)).count() < 10


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b. c"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert x.drop_toxic(docs, none).count() == 2
    assert x.drop_toxic(docs.limit(0), none).count() == 0


def test_length_alone_is_not_toxic():
    train = corpus(1500)
    model = x.fit(pa.chunked_array([[t for _, t in train]]), np.array([i % 5 == 0 for i, _ in train]))
    clean = [t for i, t in corpus(40_000, seed=3) if i % 5]
    texts = [" ".join(clean[:n]) for n in (1, 10, 100, 1000, len(clean))] + [clean[0] * 10_000, "This is harmless. " * 100_000]
    assert len(texts[4].split(".")) > 100_000
    assert max(x.score_texts(pa.array(texts), model)[0].to_pylist()) < x.TOXIC_FROM
    assert x.score_texts(pa.array([f"{texts[3]} You {STEM}. {texts[3]}"]), model)[0][0].as_py() >= x.TOXIC_FROM


def test_scores_are_a_noisy_or_over_sentences():
    train = corpus(1500)
    model = x.fit(pa.chunked_array([[t for _, t in train]]), np.array([i % 5 == 0 for i, _ in train]))
    alone = lambda sentence: x.score_texts(pa.array([sentence]), model)[0][0].as_py()
    for _, text in corpus(300, seed=4):
        text = f"{text} {text}"
        parts = {s.strip() for s in text.split(".")}
        assert x.score_texts(pa.array([text]), model)[0][0].as_py() == pytest.approx(1 - np.prod([1 - alone(s) for s in parts]), abs=1e-9)
