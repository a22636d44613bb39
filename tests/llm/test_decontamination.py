import random
import re

import pyarrow as pa
import pytest

from strata.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(A_TO_Z))


def by_hand(text, items, passage):
    """The same digest by looking at every word of the text for every window."""
    w, hit, named = words(text), set(), set()
    for item_id, item in items:
        v = words(item)
        for i in range(max(1, len(v) - passage + 1)) if v else ():
            window = v[i:i + passage]
            for p in range(len(w) - len(window) + 1):
                if w[p:p + len(window)] == window:
                    hit.update(range(p, p + len(window)))
                    if item_id is not None:
                        named.add(str(item_id))
    return len(w), len(hit), sorted(named)


def random_rows(seed):
    rnd = random.Random(seed)
    vocabulary = ["a", "B", "c1", "é", "dog", "Éa", "日本"][:rnd.randint(2, 7)]
    say = lambda most: rnd.choice([" ", ", ", "\n"]).join(rnd.choices(vocabulary, k=rnd.randint(0, most)))
    items = [(i, say(9)) for i in range(6)] + [(3, say(5)), (None, say(6)), (9, None), (10, "...")]
    texts = [say(40) for _ in range(30)] + [None, "", "?!", "x" * 300_000, "a"]
    return texts, items


@pytest.mark.parametrize("seed", range(12))
def test_shard_agrees_with_brute_force(seed):
    texts, items = random_rows(seed)
    got = d.match_shard(pa.array([t or "" for t in texts]), d.read_items(items), 4)
    n, hit, named, spans, longest = (a.to_pylist() for a in got)
    for k, text in enumerate(texts):
        assert (n[k], hit[k], named[k]) == by_hand(text, items, 4)
        assert sum(s["past_word"] - s["first_word"] for s in spans[k]) == hit[k]
        assert (longest[k] is None) == (hit[k] == 0)


def test_several_passes_give_the_same_result(spark, monkeypatch):
    texts, items = random_rows(99)
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    one = sorted(map(str, d.find_passages(docs, bench, ["doc_id", "n_hit"], passage=4).drop("longest").collect()))
    monkeypatch.setattr(d, "PASS_BYTES", 40)
    more = sorted(map(str, d.find_passages(docs, bench, ["doc_id", "n_hit"], passage=4).drop("longest").collect()))
    assert one == more and len(one) == len(texts)


def test_affected_documents_go_and_others_keep_their_columns(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, f"Before, {passage.upper()} after", 5), (2, passage[:-4], 6), (3, None, 7), (None, "", 8)],
        "doc_id long, text string, items int")
    bench = spark.createDataFrame([(1, f"{passage} eleven")], "item_id long, text string")
    kept = d.decontaminate(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r["items"] for r in kept.collect()) == [6, 7, 8]
    assert d.decontaminate(docs.limit(0), bench).count() == 0
    assert d.decontaminate(docs, bench.limit(0)).count() == 4
