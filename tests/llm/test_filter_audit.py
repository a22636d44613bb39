import re
from itertools import permutations
from random import Random

import numpy as np
from pyspark.sql import functions as F

from strata.llm import filter_audit as a
from strata.sinks.scratch import Scratch


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def by_running_each_order(docs, labels):
    """Apply the filters one after another to the documents themselves."""
    ids = {}
    for i, _, text in docs:
        ids[text or ""] = min(i, ids.get(text or "", i))
    rows = [(s or "", {**fails(x or ""), "E": ids[x or ""] < i}, labels.get(i, (0, 0))) for i, s, x in docs]
    out, removed_by = {}, {}
    for part in {r[0] for r in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            everyone = left
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[1][f]]
                left = [r for r in left if not r[1][f]]
                failing = [r for r in everyone if r[1][f]]
                out[part, order, step] = (len(left), len(gone), len(failing) - len(gone), sum(sum(r[1].values()) == 1 for r in failing),
                                          sum(r[2][0] == 1 for r in gone), sum(r[2][1] == 1 for r in gone))
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_equals_running_each_order(spark, tmp_path):
    rnd, docs = Random(6), []
    for i in range(300):
        words = [rnd.choice(["lorem", "Ipsum", "dolor,", "é", "B2"][:rnd.choice([1, 3, 5])]) + str(rnd.randrange(rnd.choice([3, 400]))) for _ in range(rnd.choice([0, 150, 199, 200, 260]))]
        text = rnd.choice([" ", "\n", "\t ", "　 "]).join(words) + rnd.choice(["", "", " #", "|"])
        docs.append((i, rnd.choice(["web", "web", "web", "books", "", None]), text))
    docs += [(1000 + k, docs[k % 7][1], docs[k % 7][2]) for k in range(200)] + [(2000, "web", None), (2001, "new", ""), (2002, "web", "Long tail " * 100_000)]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i in range(0, 1100, 2)]
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, source string, text string, part string").repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([*labels, (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in a.document_filter_audit(spark, str(tmp_path)).collect()}
    assert got == by_running_each_order(docs, {i: (q, t) for i, q, t in labels})


def test_survivors_of_every_set():
    rnd = np.random.default_rng(0)
    mask, counts = np.arange(16), rnd.integers(0, 9, (16, 3))
    left = a.survivors(mask, counts, 4)
    assert all((left[s] == counts[(mask & s) == 0].sum(0)).all() for s in range(16))


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (7, "a", "x"), (7, "a", "x"), (8, "b", "y")], "doc_id long, source string, text string")
    labels = spark.createDataFrame([(8, 0, 1), (8, 1, None)], "doc_id long, quality int, toxic int")
    cells = a.failure_cells(docs, labels, {"A": F.lit(False)}, Scratch(spark, "test"))
    assert sorted(tuple(r) for r in cells.where("documents > 0").collect()) == [("a", 0, 1, 0, 0), ("a", 2, 2, 0, 0), ("b", 0, 1, 1, 1)]
    assert a.audit(a.failure_cells(docs.limit(0), labels, {"A": F.lit(False)}, Scratch(spark, "test")), "AE").count() == 0
