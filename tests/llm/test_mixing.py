import random

import pytest

from strata.llm import mixing as m


def targets_by_hand(sizes, most=3):
    """Share by weight, cut at the limit and share the rest again until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[k % 3] for k, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s] + 1e-9}
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.mark.parametrize("range_rows", [20, 50_000])
def test_every_source_comes_to_its_target(spark, monkeypatch, range_rows):
    monkeypatch.setattr(m, "RANGE_ROWS", range_rows)
    rnd = random.Random(4)
    rows = [(i, rnd.choice(["hot"] * 8 + ["a", "é", "b", None, "", "tiny"]), rnd.choice([0, 1, 5, 300]), "x") for i in range(1500)]
    rows += [(7, "twice", 40, "x"), (7, "twice", 40, "x"), (None, "b", 9, "x"), (2000, "empty", 0, "x")]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, other string")
    got = m.mix(df).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, s, n, _ in rows:
        sizes[s] = sizes.get(s, 0) + n
    want = targets_by_hand(sizes)
    for s in sizes:
        mine = [r for r in got if r.source == s]
        assert all(r.source_size == sizes[s] and r.target == pytest.approx(want[s]) for r in mine)
        assert abs(sum(r.taken for r in mine) - want[s]) <= 2
        assert all(0 <= r.taken <= 3 * r.size for r in mine)
    assert sorted(map(str, got)) == sorted(map(str, m.mix(df.repartition(7)).collect()))


def test_documents_of_the_mix(spark):
    rnd = random.Random(1)
    rows = [(i, " \n".join(f"w{i}é" for _ in range(rnd.randint(1, 20))) + " ", "ab"[i % 7 == 0], i) for i in range(400)]
    rows += [(900, None, "a", 0), (901, "", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken long")
    mixed = m.mixed_documents(docs)
    assert mixed.columns == docs.columns
    whole, words = {i: t for i, t, _, _ in rows}, {"a": 0, "b": 0}
    cut = 0
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
        cut += r.text != whole[r.doc_id]
        assert whole[r.doc_id].startswith(r.text) and r.taken == r.doc_id
    sizes = {s: sum(len((t or "").split()) for _, t, x, _ in rows if x == s) for s in "ab"}
    assert cut <= 2 and all(abs(words[s] - t) <= 1 for s, t in targets_by_hand(sizes).items())
    assert m.mixed_documents(docs.limit(0)).count() == 0
