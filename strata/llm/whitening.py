"""Whiten embeddings: express them along their principal components, each with variance 1.

The components are right singular vectors of the centred vectors, found by
Golub-Kahan-Lanczos bidiagonalisation. Each step multiplies the rows with one
direction and the result with the rows again, in one scan that Spark spreads
over the table, and gives one more left and right vector. Both are kept
orthogonal to all earlier ones. A small bidiagonal matrix remains, whose
singular values and vectors give the deviations and components.

Left vectors have one entry per row of the table. They are never stored: each
is the rows times some direction, which is kept instead, so a scan computes
the entries it needs. Steps therefore leave nothing behind that a lost executor
could take along.

Components are scaled to whole numbers first, which makes sums exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sinks.scratch import Scratch

WANTED = 32
SCALE, SHIFT = 64, 1_000_000
#: Scaled components stay within this size, so that their differences fit 64 bits.
MOST = 1 << 60
#: Bytes of scaled vectors in one block.
BLOCK_BYTES = 4_000_000
#: Directions with less than this part of the greatest deviation count as having none.
NOTHING = 1e-7
_WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


class Centre(NamedTuple):
    """The number of rows, their exact sums, and the mean as a whole number and a rest, which keeps differences precise."""

    n: int
    sums: list[int]
    whole: np.ndarray
    rest: np.ndarray

    def off(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest


class Components(NamedTuple):
    """Unit directions, one a row, by falling ``deviation``, and the part of all variance that each explains."""

    direction: np.ndarray
    deviation: np.ndarray
    explained: np.ndarray


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the components as whole numbers, of all usable rows of ``vectors`` (vec_id, embedding).

    Vectors that are null, hold null or non-finite components, or have another
    length than most, take no part.
    """
    v = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", v.alias("v")).where(F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    rows = rows.where(F.size("v") > 0)
    usual = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    whole = lambda c: F.floor(F.greatest(F.least(c * SCALE, F.lit(float(MOST))), F.lit(-float(MOST)))) + SHIFT
    return rows.where(F.size("v") == (usual.size if usual else 0)).select("vec_id", F.transform("v", whole).alias("x"))


def pack(rows: DataFrame) -> DataFrame:
    """The rows of :func:`scaled_vectors` in blocks: their ``ids``, and ``x`` as 64-bit numbers in a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            for at in range(0, len(x), step := max(1, BLOCK_BYTES // (8 * x.shape[1]))):
                yield pa.RecordBatch.from_arrays([pa.array([batch.column(0)[at:at + step].to_pylist()], pa.list_(pa.int64())), pa.array([x[at:at + step].tobytes()])], ["ids", "x"])

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(run, "ids array<long>, x binary")


class Rows:
    """The rows of a table of blocks, for sums over all of them.

    These run as plain jobs on the stored blocks, because there is one for each
    step, and planning it as a query would take longer than the scan. Sums of
    many tasks are added up in a tree, so the driver gets few of them.
    """

    def __init__(self, blocks: DataFrame, size: int):
        self.size, self._blocks = size, blocks.select("x").rdd
        self._levels = 1 if self._blocks.getNumPartitions() <= 100 else 3

    def sum(self, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """``measure`` of each block's rows, added up."""
        size = self.size

        def add(total: np.ndarray | int, block: tuple[bytes]) -> np.ndarray:
            return total + measure(np.frombuffer(block[0], np.int64).reshape(-1, size))

        return self._blocks.treeAggregate(0, add, lambda a, b: a + b, self._levels)


def find_centre(rows: Rows) -> Centre:
    def halves(x: np.ndarray) -> np.ndarray:  # which can't overflow
        return np.concatenate([[len(x)], (x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)])

    n, *found = map(int, rows.sum(halves))
    sums = [(high << 32) + low for high, low in zip(found[:rows.size], found[rows.size:], strict=True)]
    return Centre(n, sums, np.array([s // n for s in sums], np.int64), np.array([s % n / n for s in sums]))


def _product(rows: Rows, centre: Centre, way: np.ndarray, earlier: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """With y = the centred rows times ``way``: y's square, its products with earlier left vectors, and the rows' product with it."""
    def measure(x: np.ndarray) -> np.ndarray:
        x = centre.off(x)
        y = x @ way
        return np.concatenate([[y @ y], (x @ earlier.T).T @ y, y @ x])

    found = rows.sum(measure)
    return found[0], found[1:1 + len(earlier)], found[1 + len(earlier):]


def _apart(v: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``v`` without its parts along ``others``; the second time takes what rounding left."""
    for _ in range(2):
        v = v - (others @ v) @ others
    return v


def bidiagonalise(rows: Rows, centre: Centre, wanted: int = WANTED, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest singular values of the centred rows and their right vectors, fewer if the rest is nothing.

    Steps end when these no longer change, or when the rows' dimensions are
    used up. One start can miss directions of equal deviation, so steps go on
    from a new one, orthogonal to all before, until one leads to smaller values only.
    """
    size, random = rows.size, np.random.default_rng(seed)
    right, ways, back = np.zeros((0, size)), np.zeros((0, size)), np.zeros((0, size))  # back: the rows' products with left vectors
    diagonal, beside, begun = [], [], 0

    def start() -> np.ndarray:
        v = _apart(random.normal(size=size), right)
        return v / np.linalg.norm(v)

    def solve(first: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left, values, turned = np.linalg.svd(np.diag(diagonal[first:]) + np.diag(beside[first:len(diagonal) - 1], 1))
        return left, values, turned @ right[first:]

    v, link, fresh = start(), 0.0, True
    while True:
        way = v - link * ways[-1] if len(ways) else v
        square, along, product = _product(rows, centre, way, ways)
        if along @ along > 0.01 * square:  # much of it was lost to earlier vectors: measure what is left again
            way = way - along @ ways
            square, along, product = _product(rows, centre, way, ways)
        length = np.sqrt(max(0.0, square - along @ along))
        right = np.vstack([right, v])
        some = length > 1e-9 * max([length, *diagonal])
        diagonal.append(length if some else 0.0)
        ways = np.vstack([ways, (way - along @ ways) / length if some else np.zeros(size)])
        back = np.vstack([back, (product - along @ back) / length if some else np.zeros(size)])
        if len(right) == size or fresh and not some:
            break
        rest = _apart(back[-1], right)
        link = float(np.linalg.norm(rest))
        fresh = link <= 1e-12 * max(diagonal)
        if not fresh:
            (left, values, _), (last, leading, _) = solve(), solve(begun)
            if len(values) >= wanted and (link * np.abs(left[-1, :wanted]) <= 1e-15 * values[0]).all() and link * abs(last[-1, 0]) <= 1e-6 * leading[0]:
                if leading[0] < values[wanted - 1]:
                    break
                fresh = True
        if fresh:
            v, link, begun = start(), 0.0, len(right)
        else:
            v = rest / link
        beside.append(link)
    _, values, vectors = solve()
    kept = (values > NOTHING * values[0])[:wanted]
    return values[:wanted][kept], vectors[:wanted][kept]


def principal_components(rows: Rows, centre: Centre, wanted: int = WANTED) -> Components:
    values, vectors = bidiagonalise(rows, centre, wanted)
    total = rows.sum(lambda x: (centre.off(x) ** 2).sum())
    return Components(vectors, values / np.sqrt(centre.n), values**2 / total if total else values)


def _deviations(x: np.ndarray, centre: Centre) -> list[int | None]:
    """The exact squared distance from the centre times n squared; None beyond 64 bits."""
    off = np.array([s - centre.n * int(w) for s, w in zip(centre.sums, centre.whole, strict=True)])  # n * x - sums = n * (x - whole) - off
    x = x - centre.whole
    if x.size and (int(np.abs(x).max()) + 1) * centre.n >= int(np.sqrt(2.0**62 / x.shape[1])):
        exact = [sum((centre.n * int(c) - int(o)) ** 2 for c, o in zip(row, off, strict=True)) for row in x]
        return [d if d < 1 << 63 else None for d in exact]
    return ((centre.n * x - off) ** 2).sum(1).tolist()


def whiten(vectors: DataFrame, scratch: Scratch, wanted: int = WANTED) -> DataFrame:
    """Each usable row of ``vectors`` (vec_id, embedding) along each of up to ``wanted`` principal components.

    Components are numbered from 1 by falling variance. ``whitened`` is the
    centred vector along one, over its deviation; ``explained`` the part of all
    variance that it has; ``identity_error`` how far the covariance of all
    whitened rows is from the identity, at most; ``n`` the number of rows, and
    ``deviation`` the row's exact squared distance from the centre times n
    squared, null beyond 64 bits. Repeated rows count and return each. Rows
    without any variance, such as a single one, have no components and
    return nothing. Other columns are ignored. See :func:`scaled_vectors` for
    rows left out.
    """
    blocks = scratch.save(pack(scaled_vectors(vectors)), "blocks")
    some = blocks.select(F.size("ids").alias("n"), F.octet_length("x").alias("bytes")).first()
    if some is None:
        return blocks.sparkSession.createDataFrame([], _WHITENED)
    rows = Rows(blocks, some.bytes // 8 // some.n)
    centre = find_centre(rows)
    found = principal_components(rows, centre, wanted)
    k, along = len(found.deviation), (found.direction / found.deviation[:, None]).T

    def square(x: np.ndarray) -> np.ndarray:
        w = centre.off(x) @ along
        return w.T @ w

    error = float(np.abs(rows.sum(square) / centre.n - np.eye(k)).max()) if k else 0.0

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                ids, x = ids.values, np.frombuffer(x, np.int64).reshape(len(ids), -1)
                each = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays([
                    ids.take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), centre.n)),
                    pa.array(_deviations(x, centre), pa.int64()).take(each), pa.array((centre.off(x) @ along).reshape(-1)),
                    pa.array(np.tile(found.explained, len(x))), pa.array(np.full(len(each), error))], names=[c.split()[0] for c in _WHITENED.split(", ")])

    return blocks.mapInArrow(spread, _WHITENED)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings along their 32 leading principal components."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), Scratch(spark, "whitening"))
