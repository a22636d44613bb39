import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import token_counts as t

FOLDER = os.environ["TOKENIZER_DIR"]


def sample_texts():
    rnd = random.Random(4)
    parts = [" ", " ", " ", "  ", "\n", "\t", "　", "\x1c", "\x85", "the", "don't", "'s", "it's", "42", "é", "日本", "...", "!", "<|endoftext|>", "\r\n", "zxqv"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 60))) for _ in range(1500)]
    return texts + ["word " * 200_000, "日" * 50_000, "x" * 30_000, " ", "", "the", " the", "a  b   c", "y" * 70 + " " + "y" * 70, "y" * 70 + " " + "y" * 70]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_equals_encoding_whole_texts(spark, name):
    texts, path = sample_texts(), os.path.join(FOLDER, name)
    docs = spark.createDataFrame([(i, x, 7) for i, x in enumerate(texts)] + [(None, None, 7), (3, texts[3], 7)], "doc_id long, text string, n_tokens int").repartition(6)
    if name.endswith(".json"):
        plain = Tokenizer.from_file(path)
        want = [len(e) for e in plain.encode_batch(texts, add_special_tokens=False)]
    else:
        want = [len(x) for x in SentencePieceProcessor(model_file=path).encode(texts)]
    got = t.count_tokens(docs, path, ["doc_id", "n_tokens"])
    assert got.columns == ["doc_id", "n_bytes", "n_tokens"]
    expected = [(i, len(x.encode()), n) for i, (x, n) in enumerate(zip(texts, want))]
    assert sorted(map(tuple, got.where("doc_id is not null").collect())) == sorted([*expected, expected[3]])
    assert [tuple(r) for r in got.where("doc_id is null").collect()] == [(None, 0, 0)]
    assert got.limit(0).count() == 0 and t.count_tokens(docs.limit(0), path, ["doc_id"]).count() == 0


def test_cache_starts_anew(monkeypatch):
    monkeypatch.setattr(t, "MOST_CACHED", 5)
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    plain = Tokenizer.from_str(definition)
    frequent = t.frequent_pretokens(plain)
    assert frequent["the"] == 1 and 20_000 < len(frequent) < 50_257
    counter, texts = t.Counter(definition, frequent), sample_texts()[:1500]
    for k in range(0, 1500, 100):
        assert counter(texts[k:k + 100]).tolist() == [len(e) for e in plain.encode_batch(texts[k:k + 100], add_special_tokens=False)]
        assert len(counter.known) <= len(frequent) + 6


def test_of_documents(spark, tmp_path):
    spark.createDataFrame([(1, "a " * 513), (2, "a " * 511 + "a")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [tuple(r) for r in t.document_token_counts(spark, str(tmp_path)).orderBy("doc_id").collect()] == [(1, 1026, 514, True), (2, 1023, 512, False)]
