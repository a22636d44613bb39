import numpy as np
import pytest

from strata.llm import whitening as w
from strata.sinks.scratch import Scratch


def table(spark, x):
    rows = [(i, [float(c) for c in v], f"n{i}") for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(5)


def by_eigenvectors(x, k):
    """The same by the eigenvectors of the whole covariance matrix."""
    x = np.floor(64 * x) + 1_000_000
    x = x - x.mean(0)
    values, vectors = np.linalg.eigh(x.T @ x / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    return x @ vectors[:, :k] / np.sqrt(values[:k]), values[:k] / values.sum(), np.rint((x**2).sum(1) * len(x)**2)


def compare(spark, x, k, tolerance=1e-9):
    got = w.whiten(table(spark, x), Scratch(spark, "test"), k).toPandas().sort_values(["vec_id", "component"])
    white, explained, deviation = by_eigenvectors(x, k)
    found = got.whitened.to_numpy().reshape(len(x), -1)
    signs = np.sign((found * white).sum(0))
    assert np.allclose(found * signs, white, atol=tolerance)
    assert np.allclose(got.explained.to_numpy()[:k], explained, rtol=1e-9)
    assert np.allclose(got.deviation.to_numpy()[::k], deviation, rtol=1e-12) and (got.n == len(x)).all()
    assert got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-9
    assert got.component.tolist() == list(range(1, k + 1)) * len(x)


def test_equals_eigenvectors_of_the_covariance(spark):
    rnd = np.random.default_rng(3)
    compare(spark, rnd.normal(size=(700, 12)) * np.linspace(1, 3, 12), 5)


def test_stops_before_all_dimensions_are_used(spark, monkeypatch):
    rnd, scans = np.random.default_rng(4), []
    monkeypatch.setattr(w, "_product", lambda *a, f=w._product: scans.append(1) or f(*a))
    spread = np.append([90, 60, 40], np.linspace(0.1, 1, 57))
    compare(spark, rnd.normal(size=(900, 60)) * spread, 3)
    assert len(scans) < 50


def test_equal_deviations_and_missing_dimensions(spark):
    # Every sign pattern along four axes: all deviations are equal. Two more dimensions never vary.
    x = np.array([[1 if k >> b & 1 else -1 for b in range(4)] + [0.5, 0] for k in range(16)], float)
    got = w.whiten(table(spark, x), Scratch(spark, "test")).toPandas()
    assert sorted(got.component.unique()) == [1, 2, 3, 4] and got.identity_error.max() < 1e-12
    assert np.allclose(got.explained, 0.25)


def test_odd_rows_and_few_rows(spark):
    x = np.random.default_rng(5).normal(size=(40, 3))
    odd = spark.createDataFrame([(100, None, ""), (101, [1.0, None, 2.0], ""), (102, [1.0, float("nan"), 2.0], ""), (103, [float("-inf")] * 3, ""), (104, [1.0], ""), (105, [], "")],
                                "vec_id long, embedding array<double>, component string")
    got = w.whiten(table(spark, x).union(odd).union(table(spark, x[:1])), Scratch(spark, "test"))
    assert got.count() == 41 * 3 and {r.vec_id for r in got.select("vec_id").distinct().collect()} == set(range(40))
    for few in (x[:0], x[:1], np.repeat(x[:1], 5, 0)):
        assert w.whiten(table(spark, few), Scratch(spark, "test")).count() == 0


def test_distances_beyond_64_bits(spark):
    x = np.array([[1e3, 0], [-1e3, 1], [1e14, 2], [3, 1e300]])
    got = w.whiten(table(spark, x), Scratch(spark, "test")).toPandas()
    assert got.deviation.isna().all() and np.isfinite(got.whitened).all()
    scaled = [[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in x[:2]]
    exact = [sum((2 * c - s) ** 2 for c, s in zip(v, map(sum, zip(*scaled)))) for v in scaled]
    assert w.whiten(table(spark, x[:2]), Scratch(spark, "test")).orderBy("vec_id").toPandas().deviation.tolist() == pytest.approx(exact, rel=0)
