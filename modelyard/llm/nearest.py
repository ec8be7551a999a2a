"""Exact search for the vectors with the largest inner product, by branch and
bound in one ball tree per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 16384
QUERY_BLOCK = 1024
LEAF = 256


class BallTree:
    """Nodes of vectors, each with its centre, radius and smallest id. A node of more
    than LEAF vectors is halved along its widest direction, so equal vectors do no
    harm."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.members, self.children = [np.arange(len(ids))], []
        for own in self.members:
            if len(own) <= LEAF:
                self.children.append(None)
                continue
            points = vectors[own]
            far = points[np.argmax(((points - points[0]) ** 2).sum(1))]
            other = points[np.argmax(((points - far) ** 2).sum(1))]
            order = own[np.lexsort((ids[own], points @ (other - far)))]
            self.children.append((len(self.members), len(self.members) + 1))
            self.members += [order[: len(own) // 2], order[len(own) // 2:]]
        self.centres = np.array([vectors[own].mean(0) for own in self.members])
        self.radii = np.array([np.sqrt(((vectors[own] - c) ** 2).sum(1).max())
                               for own, c in zip(self.members, self.centres)])
        self.least_ids = np.array([ids[own].min() for own in self.members])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple:
        """The best k (score, id) per query, at least as good as its floor score.

        Queries go down the tree together. Each enters the child of the higher upper
        bound first, and a node whose bound cannot beat its kth result so far is left
        out with all below it."""
        lengths = np.sqrt((queries ** 2).sum(1))
        scores = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)

        def bound(node: int, rows: np.ndarray) -> np.ndarray:
            found = queries[rows] @ self.centres[node] + lengths[rows] * self.radii[node]
            return np.floor(found + 1e-6 * (1 + np.abs(found)))

        def visit(node: int, rows: np.ndarray, best: np.ndarray) -> None:
            worst = np.maximum(scores[rows, -1], floor[rows])
            rows = rows[(best > worst) | ((best == worst) & (
                (scores[rows, -1] < worst) | (self.least_ids[node] < ids[rows, -1])))]
            if not len(rows):
                return
            if self.children[node] is None:
                own = self.members[node]
                found = queries[rows] @ self.vectors[own].T
                found[self.ids[own][None, :] == query_ids[rows][:, None]] = -np.inf
                scores[rows], ids[rows] = _best(
                    np.hstack([scores[rows], found]), np.hstack([ids[rows], np.broadcast_to(self.ids[own], found.shape)]), k)
                return
            left, right = self.children[node]
            bounds = {left: bound(left, rows), right: bound(right, rows)}
            leftward = bounds[left] >= bounds[right]
            for child, some in ((left, leftward), (right, ~leftward), (right, leftward), (left, ~leftward)):
                visit(child, rows[some], bounds[child][some])

        every = np.arange(len(queries))
        visit(0, every, bound(0, every))
        return scores, ids


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors of the largest inner
    product with each query, exact, ties to the smaller id.

    Both tables have vec_id and an integer-valued ``vector`` (array<double>); a
    query never finds the vector of its own id, and only vectors of its own
    length. Rows with a null id or vector take no part. Scores are exact below
    2**53. With k vectors or fewer to find, a query gets them all.

    Vectors are dealt into shards and queries into blocks, and a task searches
    one shard for one block. A first pass takes each query to a single shard;
    the kth score found there is passed on as the floor for all others, so most
    of their tree is never opened.
    """
    usable = "vec_id is not null and vector is not null and size(vector) > 0"
    vectors, queries = (df.where(usable).select(F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"))
                        for df in (vectors, queries))
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    placed = vectors.select(F.size("vector").alias("length"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), "vec_id", "vector")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    home = F.pmod(block, F.lit(shards)).cast("int")
    asked = queries.select(F.size("vector").alias("length"), block.alias("block"), home.alias("home"), "vec_id", "vector")
    place = ["length", "shard", "block"]

    def search(points: pa.Table, asking: pa.Table) -> pa.Table:
        n, m = len(asking), len(points)
        if not n or not m:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        ids = asking["vec_id"].to_numpy()
        scores, found = BallTree(points["vec_id"].to_numpy(), _matrix(points["vector"])).search(
            ids, _matrix(asking["vector"]), asking["floor"].to_numpy(), k)
        held = np.isfinite(scores)
        return pa.table({"query_id": np.repeat(ids, k)[held.ravel()], "vec_id": found[held], "score": scores[held]})

    def searched(asking: DataFrame, wanted: DataFrame) -> DataFrame:
        """Send every shard to the blocks that ask it."""
        copies = placed.join(wanted, "shard")
        return copies.groupBy(*place).cogroup(asking.groupBy(*place)).applyInArrow(
            search, "query_id long, vec_id long, score double")

    spark = vectors.sparkSession
    grid = spark.range(blocks).select(F.col("id").cast("int").alias("block"))
    at_home = F.pmod(F.col("block"), F.lit(shards)).cast("int")
    first = searched(asked.select("length", F.col("home").alias("shard"), "block", "vec_id", "vector",
                                  F.lit(float("-inf")).alias("floor")), grid.select("block", at_home.alias("shard")))
    floors = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("floor"))
    floor = F.when(F.col("n") >= k, F.col("floor")).otherwise(F.lit(float("-inf")))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("home"))
    again = asked.join(floors.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").select(
        "length", F.explode(others).alias("shard"), "block", "vec_id", "vector", F.coalesce(floor, F.lit(float("-inf"))).alias("floor"))
    pairs = grid.select("block", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")).where(
        F.col("shard") != at_home)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(searched(again, pairs)).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))
