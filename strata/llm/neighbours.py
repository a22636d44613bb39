"""Approximate nearest neighbours by NN-descent and greedy search of the graph.

A graph links every vector to near ones. It begins with the nearest of those
that lie close along some random directions. NN-descent then improves it: the
neighbours of a vector, and those that it is a neighbour of, are likely to be
close to each other, so they are brought together and compared. A search starts
at a vector's place in the graph and moves on to the neighbours of the nearest
vectors found so far.

The graph is built on components rounded to 8 bits, which keeps what is
shuffled small. Each vector has a scale of its own, so a very large one doesn't
blur the others. Searches measure distances on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sinks.scratch import Scratch

#: Neighbours of each vector, and how many of those that it is a neighbour of take part in a comparison.
DEGREE, REVERSE = 40, 20
DIRECTIONS, BLOCK = 12, 2048
ROUNDS = 3
#: Nearest vectors found so far whose neighbours a search looks at, and how often.
BEAM, HOPS = 100, 3
_LINKS = "node long, near long, distance float"


def _nearest(found: DataFrame, most: int) -> DataFrame:
    """``near``: the closest of each node's links, each once."""
    return found.groupBy("node").agg(F.slice(F.array_sort(F.collect_set(F.struct("distance", "near"))), 1, most).alias("near"))


def _encoded(vectors: np.ndarray) -> list[bytes]:
    """Each row as its scale, a 32-bit number, and its components in parts of that."""
    scale = np.minimum(np.abs(vectors).max(1) / 127, 1e15).astype(np.float32)
    parts = np.clip(np.rint(vectors / np.maximum(scale, 1e-30)[:, None].astype(float)), -127, 127).astype(np.int8)
    return [s.tobytes() + p.tobytes() for s, p in zip(scale, parts, strict=True)]


def _matrix(codes: pa.Array) -> np.ndarray:
    raw = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), -1)
    return raw[:, 4:].astype(np.float32) * raw[:, :4].copy().view(np.float32)


def _links(node: np.ndarray, near: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(near), pa.array(distance.astype(np.float32))], ["node", "near", "distance"])


def _squares(x: np.ndarray) -> np.ndarray:
    """Squared distances between all rows."""
    s = (x * x).sum(1)
    return np.maximum(s[:, None] + s - 2 * x @ x.T, 0)


def _first_links(codes: DataFrame, size: int, degree: int) -> DataFrame:
    """The nearest among about ``BLOCK`` vectors beside each one, along several random directions."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = max(1, round(batch.num_rows / BLOCK))
            for rows in np.array_split(np.arange(batch.num_rows), parts):
                part = batch.slice(rows[0], len(rows))
                node, d = part.column(0).to_numpy(), _squares(_matrix(part.column(1)))
                np.fill_diagonal(d, np.inf)
                if (k := min(degree, len(node) - 1)) > 0:
                    near = np.argpartition(d, k - 1, 1)[:, :k]
                    yield _links(np.repeat(node, k), node[near].reshape(-1), np.take_along_axis(d, near, 1).reshape(-1))

    found = None
    for k in range(DIRECTIONS):
        way = np.random.default_rng(k).normal(size=size)
        along = F.aggregate(F.zip_with("vector", F.lit(way.tolist()), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        links = codes.select("node", "code", along.alias("along")).repartitionByRange("along").sortWithinPartitions("along").drop("along").mapInArrow(compare, _LINKS)
        found = links if found is None else found.union(links)
    return found


def _descend(codes: DataFrame, graph: DataFrame, degree: int) -> DataFrame:
    """Links found by comparing the neighbours of each node that beat what the compared ones have."""
    links = graph.select("node", F.explode("near").alias("l")).select("node", F.col("l.near").alias("near"), F.col("l.distance").alias("distance"))
    back = _nearest(links.select(F.col("near").alias("node"), F.col("node").alias("near"), "distance"), REVERSE)
    back = back.select("node", F.explode("near.near").alias("near"))
    worst = F.when(F.size("near") >= degree, F.element_at("near", -1)["distance"]).otherwise(F.lit(float("inf"))).cast("float")
    known = codes.select("node", "code").join(graph.select("node", worst.alias("worst")), "node").withColumnRenamed("node", "near")
    together = (links.select("node", "near").union(back).distinct().join(known, "near")
                .groupBy("node").agg(F.collect_list("near").alias("near"), F.collect_list("worst").alias("worst"), F.collect_list("code").alias("code")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for near, worst, code in zip(*batch.columns, strict=True):
                near, worst, d = near.values.to_numpy(), worst.values.to_numpy(), _squares(_matrix(code.values))
                np.fill_diagonal(d, np.inf)
                a, b = np.nonzero(d < worst[:, None])
                out.append((near[a], near[b], d[a, b]))
            yield _links(*map(np.concatenate, zip(*out)))

    return together.select("near", "worst", "code").mapInArrow(compare, _LINKS).distinct()


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """Each different usable vector once, in double precision, as ``node``, the smallest vec_id that has it, with the ``copies`` smallest ids.

    Vectors that are null or zero, hold null or non-finite components, or have
    another length than most, take no part.
    """
    v = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", v.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    first = Window.partitionBy("vector").orderBy("vec_id")
    return (rows.where(F.size("vector") == (sizes.n if sizes else 0)).withColumn("k", F.row_number().over(first)).where(F.col("k") <= copies)
            .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).select(F.element_at("ids", 1).alias("node"), "vector", "ids"))


def build_graph(nodes: DataFrame, scratch: Scratch, degree: int = DEGREE, rounds: int = ROUNDS) -> DataFrame:
    """``near``: about the ``degree`` nearest other nodes of each of ``nodes`` (node, vector)."""
    size = nodes.agg(F.max(F.size("vector"))).first()[0]
    if size is None:
        return nodes.sparkSession.createDataFrame([], "node long, near array<struct<distance: float, near: long>>")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes = _encoded(b.column(1).flatten().to_numpy().reshape(b.num_rows, -1)) if b.num_rows else []
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(codes, pa.binary())], ["node", "vector", "code"])

    codes = scratch.save(nodes.select("node", "vector").mapInArrow(pack, "node long, vector array<double>, code binary"), "codes")
    graph = scratch.save(_nearest(_first_links(codes, size, degree), degree), "graph_0")
    for k in range(1, rounds + 1):
        old = graph.select("node", F.explode("near").alias("l")).select("node", "l.near", "l.distance")
        graph = scratch.save(_nearest(old.union(_descend(codes, graph, degree)), degree), f"graph_{k}")
    return graph


def search(nodes: DataFrame, graph: DataFrame, queries: DataFrame, scratch: Scratch, beam: int = BEAM, hops: int = HOPS) -> DataFrame:
    """Nodes near each of ``queries`` (node, itself in the graph), as ``found``: their distances and numbers, nearest first."""
    ways = graph.select(F.col("node").alias("at"), F.col("near.near").alias("next"))
    place = nodes.select(F.col("node").alias("to"), F.col("vector").alias("there"))
    asked = queries.join(nodes.select("node", "vector"), "node")
    apart = F.sqrt(F.aggregate(F.zip_with("vector", "there", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b))
    found = None
    for hop in range(hops + 1):
        start = asked.select("node", F.col("node").alias("at")) if found is None else found.select("node", F.explode(F.slice("found.to", 1, beam)).alias("at"))
        to = start.join(ways, "at").select("node", F.explode("next").alias("to")).where("node <> to").distinct()
        near = to.join(place, "to").join(asked, "node").select("node", F.struct(apart.alias("score"), "to").alias("found"))
        if found is not None:
            near = near.union(found.select("node", F.explode("found")))
        found = scratch.save(near.groupBy("node").agg(F.slice(F.array_sort(F.collect_set("found")), 1, max(beam, 16)).alias("found")), f"found_{hop}")
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, scratch: Scratch, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for each of ``queries`` (vec_id), rows of ``vectors`` (vec_id, embedding) themselves.

    Nearest first, ties to the smaller vec_id. Equal vectors are one place in
    the graph: of any number of copies the smallest ids are returned.
    """
    nodes = scratch.save(distinct_vectors(vectors, k + 1), "nodes")
    graph = build_graph(nodes, scratch)
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    asked = queries.distinct().join(usable, "vec_id").join(nodes.select("vector", "node", "ids"), "vector").select("vec_id", "node", "ids")
    found = search(nodes, graph, asked.select("node").distinct(), scratch)
    copies = asked.select("vec_id", F.lit(0.0).alias("score"), F.explode("ids").alias("id"))
    others = (asked.join(found.select("node", F.explode("found").alias("f")), "node").select("vec_id", F.col("f.score").alias("score"), F.col("f.to").alias("to"))
              .join(nodes.select(F.col("node").alias("to"), F.col("ids").alias("theirs")), "to").select("vec_id", "score", F.explode("theirs").alias("id")))
    order = F.row_number().over(Window.partitionBy("vec_id").orderBy("score", "id"))
    return (copies.union(others).where("id <> vec_id").withColumn("rank", order).where(F.col("rank") <= k)
            .select(F.col("vec_id").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest vectors of every hundredth one, among all."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0").select("vec_id"), Scratch(spark, "neighbours"))
