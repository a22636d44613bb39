import numpy as np

from strata.llm import neighbours as n
from strata.sinks.scratch import Scratch


def test_recall_copies_and_odd_rows(spark):
    rnd = np.random.default_rng(1)
    x = rnd.normal(size=(3000, 16)).astype(np.float32)
    x[100:400] = x[100]  # a crowd of copies
    x[7], x[1500] = 1e4 * x[7], 1e9 * x[1500]  # far larger than the rest
    rows = [(i, v.tolist(), i) for i, v in enumerate(x)]
    odd = [(5000, None, 0), (5100, [0.0] * 16, 0), (5200, [1.0] * 15 + [None], 0), (5300, [float("nan")] * 16, 0), (5400, [1.0], 0), (5500, [float("inf")] * 16, 0), (None, [1.0] * 16, 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int").repartition(5)
    got = n.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0").select("vec_id"), Scratch(spark, "test")).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 100)) and all(len(f) == 10 for f in found.values())
    right = 0
    for q, f in found.items():
        d = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(1))
        assert np.allclose([s for _, s in f], [d[i] for i, _ in f], rtol=1e-12) and f == sorted(f, key=lambda p: (p[1], p[0]))
        d[q] = np.inf
        right += len({i for i, _ in f} & set(np.lexsort((np.arange(3000), d))[:10].tolist()))
    assert right >= 0.95 * 10 * len(found)
    assert [i for i, _ in found[200]] == list(range(100, 110))


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    ask = few.select("vec_id").where("vec_id = 0")
    assert [r.vec_id for r in n.nearest_neighbours(few, ask, Scratch(spark, "test")).orderBy("rank").collect()] == [1, 2]
    assert n.nearest_neighbours(few.limit(0), ask, Scratch(spark, "test")).count() == 0
