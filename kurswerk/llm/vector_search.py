"""Nearest vectors by inner product, through a hierarchical k-means tree.

The tree is fitted on a sample that grows with the square root of the table, from
``LEAST_SAMPLE`` to ``MOST_SAMPLE`` vectors, and its leaves with it; every vector goes to a leaf. A query walks
the tree best bin first: a priority queue holds open branches by the inner product
to expect in them, and leaves are visited until enough are found. How many are
enough is calibrated: the true neighbours of ``CALIBRATION_QUERIES`` queries are
found by brute force, and visits widen until ``RECALL`` of them are reached.

Equal vectors are searched once, with only as many of their ids as a result can
hold. Leaves are split into blocks, so no task sees more than one block of vectors
and one of queries.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kurswerk.session import materialize, ship_package
from kurswerk.sources.tables import read_table

LEAST_SAMPLE, MOST_SAMPLE = 1 << 14, 1 << 17
BRANCHES = 8
LEAF_SAMPLE = 96
CALIBRATION_QUERIES = 200
RECALL = 0.97
BLOCK = 4096


class Tree:
    """Centres by node; a node without children is a leaf. ``spread`` is the deviation of a leaf's vectors in one direction."""

    def __init__(self, sample: np.ndarray):
        self.centres, self.spread, self.children = [sample.mean(0)], [0.0], [[]]
        self.random = np.random.default_rng(11)
        self._split(0, sample)
        self.centres, self.spread = np.array(self.centres), np.array(self.spread)

    def _split(self, node: int, rows: np.ndarray) -> None:
        self.spread[node] = float(np.sqrt(((rows - self.centres[node]) ** 2).sum(1).mean() / rows.shape[1]))
        if len(rows) <= LEAF_SAMPLE:
            return
        centres = rows[self.random.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(12):
            near = self._nearest(rows, centres)
            centres = np.array([rows[near == i].mean(0) if (near == i).any() else centres[i] for i in range(len(centres))])
        near = self._nearest(rows, centres)
        used = np.unique(near)
        if len(used) < 2:
            return
        for i in used:
            self.children[node].append(len(self.centres))
            self.centres.append(centres[i])
            self.spread.append(0.0)
            self.children.append([])
            self._split(len(self.children) - 1, rows[near == i])

    @staticmethod
    def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(1)

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row, by the nearest centre at each fork."""
        found, todo = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while todo:
            node, held = todo.pop()
            if not self.children[node]:
                found[held] = node
            elif len(held):
                near = self._nearest(rows[held], self.centres[self.children[node]])
                todo += [(child, held[near == i]) for i, child in enumerate(self.children[node])]
        return found

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a best-bin-first walk reaches them."""
        promise = -(self.centres @ query + 2 * self.spread * np.sqrt(query @ query))
        queue = [(promise[0], 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (promise[child], child))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _best(scores: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each row; equal scores go by the smaller ``first``."""
    return np.array([np.lexsort((first, -row))[:k] if len(row) <= 4 * k else _top(row, first, k) for row in scores])


def _top(row: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    held = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
    return held[np.lexsort((first[held], -row[held]))[:k]]


def usable(vector: str) -> Column:
    """Neither null nor zero, and all components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(vectors: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """All ids with the key of their vector, and each distinct vector with its ``k`` smallest ids.

    Rows without an id or a usable vector take no part, nor do vectors of another
    length than most. Of rows that share an id the one with the smallest vector counts.
    """
    good = vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    length = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    good = good.where(F.size("v") == (length.n if length else 0)).groupBy("vec_id").agg(F.min("v").alias("v"))
    keyed = materialize(good.select("vec_id", "v", F.xxhash64("v").alias("k1"), F.xxhash64(F.lit(1), "v").alias("k2")), "vectors")
    place = F.row_number().over(Window.partitionBy("k1", "k2").orderBy("vec_id"))
    few = keyed.withColumn("place", place).where(F.col("place") <= k)
    points = few.groupBy("k1", "k2").agg(F.first("v").alias("v"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    return keyed.select("vec_id", "k1", "k2"), points.select(F.col("ids")[0].alias("point"), "k1", "k2", "v", "ids")


def _packed(batches: Iterator[pa.RecordBatch], tree: Tree) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            rows = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield batch, rows, tree.leaves(rows)


def _visits_needed(points: DataFrame, tree: Tree, queries: DataFrame, k: int, recall: float) -> int:
    """Widen the number of leaves visited until the calibration queries reach the recall."""
    chosen = queries.orderBy(F.xxhash64("point"), "point").limit(CALIBRATION_QUERIES).select("point", "v").collect()
    asked, own = np.array([r.v for r in chosen]), np.array([r.point for r in chosen])
    shared = points.sparkSession.sparkContext.broadcast((tree, asked, own))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, wanted, own = shared.value
        for batch, rows, leaf in _packed(batches, known):
            scores = wanted @ rows.T
            scores[own[:, None] == batch.column(0).to_numpy()] = -np.inf  # a vector isn't its own neighbour
            best = _best(scores, batch.column(0).to_numpy(), k)
            query = np.repeat(np.arange(len(wanted)), best.shape[1])
            columns = [query, leaf[best.ravel()], np.take_along_axis(scores, best, 1).ravel()]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query", "leaf", "score"])

    found = points.select("point", "v").mapInArrow(nearest, "query long, leaf long, score double").where(F.col("score") > float("-inf"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    true = found.withColumn("place", place).where(F.col("place") <= k).select("query", "leaf").collect()
    order = [{leaf: i for i, leaf in enumerate(tree.visits(q))} for q in asked]
    reached = np.array([order[r.query][r.leaf] for r in true])
    visits = 1
    while len(reached) and (reached < visits).mean() < recall:
        visits += 1
    return visits


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other vectors of each row of ``vectors`` (``vec_id``, ``embedding``) that ``queries`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in
    double precision; ties go to the smaller id. A walk goes on past the calibrated
    number of leaves until it has met ``k`` other vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    keyed, points = distinct_vectors(vectors, k + 1)
    points = materialize(points, "points")
    asked = materialize(keyed.where(queries), "queries")
    asking = points.join(asked.select("k1", "k2").distinct(), ["k1", "k2"], "left_semi")
    size = min(max(LEAST_SAMPLE, 16 * math.isqrt(points.count())), MOST_SAMPLE)
    sample = points.orderBy(F.xxhash64("point"), "point").limit(size).select("v").toArrow()["v"].combine_chunks()
    if not len(sample) or asking.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = Tree(sample.flatten().to_numpy().reshape(len(sample), -1))
    visits = _visits_needed(points, tree, asking, k, recall)
    shared = spark.sparkContext.broadcast(tree)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, leaf in _packed(batches, shared.value):
            packed = pa.array([r.tobytes() for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(leaf), packed, batch.column(2)], ["leaf", "v", "ids"])

    placed = materialize(points.select("point", "v", "ids").mapInArrow(assign, "leaf long, v binary, ids array<long>"), "leaves")
    sizes = {r.leaf: (r.ids, r.rows) for r in placed.groupBy("leaf").agg(F.sum(F.size("ids")).alias("ids"), F.count("*").alias("rows")).collect()}
    blocks = spark.sparkContext.broadcast({leaf: (ids, -(-rows // BLOCK)) for leaf, (ids, rows) in sizes.items()})

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves, rows, parts = [], [], []
            queries = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1) if batch.num_rows else []
            for i, query in enumerate(queries):
                met = 0
                for turn, leaf in enumerate(shared.value.visits(query)):
                    if turn >= visits and met > k:
                        break
                    ids, count = blocks.value.get(leaf, (0, 0))
                    met += ids
                    leaves += [leaf] * count
                    parts += range(count)
                    rows += [i] * count
            packed = pa.array([q.tobytes() for q in queries], pa.binary())
            columns = [pa.array(leaves, pa.int64()), pa.array(parts, pa.int64()), batch.column(0).take(pa.array(rows, pa.int64())), packed.take(pa.array(rows, pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["leaf", "block", "query", "q"])

    walks = asking.select("point", "v").mapInArrow(walk, "leaf long, block long, query long, q binary")
    walks = materialize(walks, "visits")
    # a leaf that many queries visit meets them in several groups
    crowds = walks.groupBy("leaf", "block").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("crowds"))
    counts = spark.createDataFrame([(leaf, n) for leaf, (_, n) in blocks.value.items()], "leaf long, blocks long")
    spot = F.pmod(F.xxhash64(F.col("ids")[0]), F.col("blocks"))
    left = placed.join(counts, "leaf").withColumn("block", spot).join(crowds, ["leaf", "block"])
    left = left.select("leaf", "block", F.explode(F.sequence(F.lit(0), F.col("crowds") - 1)).alias("crowd"), "v", "ids")
    right = walks.join(crowds, ["leaf", "block"]).select("leaf", "block", F.pmod(F.xxhash64("query"), F.col("crowds")).cast("int").alias("crowd"), "query", "q")

    def search(members: pa.Table, guests: pa.Table) -> pa.Table:
        rows = []
        if members.num_rows and guests.num_rows:
            ids = members["ids"].to_pylist()
            scores = _matrix(guests["q"]) @ _matrix(members["v"]).T
            best = _best(scores, np.array([i[0] for i in ids]), k + 1)
            for query, row, places in zip(guests["query"].to_pylist(), scores, best, strict=True):
                near = [(-row[p], i) for p in places for i in ids[p]]
                rows += [(query, i, -s) for s, i in sorted(near)[: k + 1]]
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query", "vec_id", "score"])

    keys = ["leaf", "block", "crowd"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query long, vec_id long, score double")
    ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    best = found.withColumn("place", ranked).where(F.col("place") <= k + 1)
    points_asked = asking.select("k1", "k2", F.col("point").alias("query"))
    everyone = asked.select(F.col("vec_id").alias("query_id"), "k1", "k2").join(points_asked, ["k1", "k2"])
    others = everyone.join(best, "query").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector of ``embeddings``."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
