import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from strata.llm import token_files as t
from strata.sinks.scratch import Scratch

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip(spark, monkeypatch):
    rnd = random.Random(2)
    rows = [(i, " ".join(rnd.choices(["the", "é日本", "!", "<|endoftext|>", "\n\n", "xyz"], k=rnd.choice([0, 3, 90])))) for i in range(400)]
    rows += [(500, "word " * 200_000), (5, "again"), (None, None), (501, None), (502, "")]
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string")
    scratch = Scratch(spark, "test")
    files = scratch.save(t.write_tokens(docs, TOKENIZER, f"{scratch.folder}/f", length=16), "files")

    plain = Tokenizer.from_file(TOKENIZER)
    ids = {(i, x or ""): [*plain.encode(x or "", add_special_tokens=False).ids, 0] for i, x in rows}
    got = t.read_tokens(files).orderBy("start").collect()
    want = sorted((-1 if i is None else i, len(v), zlib.crc32(np.array(v, "<u4"))) for (i, _), v in ids.items())
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)
    at = 0
    for r in got:
        assert r.start == at
        at += r.n_tokens

    stream = []
    for f in files.orderBy("part").collect():
        sequences = t.TokenFile(f.uri.removeprefix("file:"))
        for k in range(len(sequences)):
            tokens, mask = sequences[k]
            assert len(tokens) == len(mask) == 16 and (k == len(sequences) - 1 or all(mask.to_pylist()))
            stream += tokens.filter(mask).to_pylist()
    assert len(stream) == at
    r = next(r for r in got if r.doc_id == 500)
    assert stream[r.start:r.start + r.n_tokens] == ids[500, "word " * 200_000]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert t.documents_as_tokens(docs, TOKENIZER).count() == 0


def test_pieces_encode_like_whole_texts(monkeypatch):
    monkeypatch.setattr(t, "MOST_PIECES", 300)
    with open(TOKENIZER, encoding="utf-8") as f:
        pieces, whole = t.Encoder(f.read(), 0), None
        f.seek(0)
        whole = t.Encoder(f.read(), 0)
    whole.by_piece = False
    rnd = random.Random(8)
    parts = [" ", " ", " ", "  ", "\n", "\t", "\u3000", "\x1c", "\x85", "the", "don't", "'s", "it's", "42", "é", "日本", "...", "!", "<|endoftext|>", "\r\n"]
    for _ in range(40):
        texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(60)]
        a, b = pieces(texts), whole(texts)
        assert a[0].tolist() == b[0].tolist() and a[1].tolist() == b[1].tolist()
    assert pieces.by_piece
