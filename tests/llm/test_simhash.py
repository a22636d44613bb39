import random

import numpy as np
import pytest
import xxhash

from strata.llm import simhash as s
from strata.llm.components import connected_components
from strata.sinks.scratch import Scratch


def by_hand(text, shingle=4):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    w = [x for x in w if x]
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + shingle]), 42) for i in range(max(1, len(w) - shingle + 1))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "a B\tc", "É é a b c d", "a b c d a b c d e", "x y " * 40_000, "  a b c d e"])
def test_fingerprint(text):
    assert s.fingerprint(text) == by_hand(text)


def groups(values, bits):
    """Components by comparing all pairs."""
    root = {v: v for v in values}
    def top(v):
        while root[v] != v:
            v = root[v]
        return v
    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= bits:
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {v: top(v) for v in values}


@pytest.mark.parametrize("group", [1, 50_000])
def test_links_connect_what_all_pairs_connect(spark, group):
    rnd = random.Random(5)
    values = set()
    for _ in range(12):  # crowds of values few bits apart, some of them joined by chains
        v = rnd.getrandbits(64)
        for _ in range(25):
            v ^= sum(1 << b for b in rnd.sample(range(64), rnd.choice([1, 2, 3, 4, 4, 5])))
            values.add(v)
    signed = {v: int(np.uint64(v).astype(np.int64)) for v in values}
    df = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    scratch = Scratch(spark, "test")
    found = {r.node: r.root for r in connected_components(s.close_links(df, scratch, 4, group), scratch).collect()}
    want = groups(values, 4)
    same = {}
    for v in values:
        same.setdefault(want[v], set()).add(found.get(signed[v], signed[v]))
    assert all(len(x) == 1 for x in same.values())
    assert len({x for y in same.values() for x in y}) == len(same)


def test_long_chain_and_hub(spark):
    chain = [(i, i + 1) for i in range(200)]
    hub = [(1000, 1000 + i) for i in range(1, 300)]
    links = spark.createDataFrame([*chain, *hub, (5, 5)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links, Scratch(spark, "test")).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {i: 1000 for i in range(1001, 1300)}


def test_groups_and_the_document_that_stays(spark):
    rnd = random.Random(3)
    say = lambda n: " ".join("".join(rnd.choices("abcdefg", k=5)) for _ in range(n))
    long = say(3000)
    rows = [(9, long, "a"), (4, long + " end", "b"), (7, say(50), "c"), (8, None, "d"), (3, "", "e"), (None, "", "f"),
            (7, say(40), "g"), (5, "Same Words", "h"), (5, "Same Words", "h"), (6, "same\nwords", "i"), (None, say(9), "j"), (None, say(9), "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = s.near_duplicates(docs, ["doc_id"], Scratch(spark, "test")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [
        (0, 0), (0, 0), (0, 3), (3, 3), (4, 4), (5, 5), (5, 5), (6, 5), (7, 7), (7, 7), (8, 3), (9, 4)]
    kept = s.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.fingerprint for r in kept.collect()) == ["b", "c", "e", "f", "g", "h", "j", "k"]
    assert s.drop_near_duplicates(docs.limit(0)).count() == 0
