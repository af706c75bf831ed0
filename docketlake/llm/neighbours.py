"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is linked to a graph, each vector to its nearest ones. The
graph is cut into parts of like size with few links between them, and a small classifier
learns which parts hold the neighbours of a vector. It places every vector in one part, and
sends a query to the parts that most probably hold its neighbours, where all vectors are
compared with it exactly. How many parts a query visits is settled on vectors that the
classifier has not seen: as few as give the wanted recall there against a full search. If
the vectors have no structure to learn, these are many; at worst all, which is exact.

Nearness is the inner product. It depends on the lengths of the vectors, so each gets one
more dimension that brings all to one length; queries get none there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from docketlake.llm.tables import store
from docketlake.sources.tables import read_table

#: The classifier is trained on half of this many vectors; the rest settle the visits.
SAMPLE_ROWS = 16_384
RECALL = 0.95
_PART_SAMPLE = 256
_LINKS = 10
_HIDDEN = 128
_PASSES = 20
#: Queries compared at once in a task, scores held at once, and vectors in one cell.
_CELL_QUERIES = 8192
_CELL_SCORES = 4 << 20
_CELL_VECTORS = 1 << 18


def nearest(vectors: np.ndarray, queries: np.ndarray, count: int, skip_self: bool = False) -> np.ndarray:
    """The ``count`` rows of ``vectors`` with the largest inner product, for each query."""
    out = np.empty((len(queries), count), np.int64)
    for at in range(0, len(queries), 1024):
        scores = queries[at : at + 1024] @ vectors.T
        if skip_self:
            scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        out[at : at + 1024] = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    return out


def _fill(scores: np.ndarray, room: int) -> np.ndarray:
    """The best part of each row, where no part takes more than ``room`` rows: a full part
    keeps those with the highest scores, and the others try their next best."""
    part, free = np.full(len(scores), -1), np.full(scores.shape[1], room)
    wishes, tried, left = np.argsort(-scores, axis=1), np.zeros(len(scores), np.int64), np.arange(len(scores))
    while len(left):
        wish = wishes[left, tried[left]]
        order = np.lexsort((-scores[left, wish], wish))
        wish = wish[order]
        taken = np.arange(len(wish)) - np.searchsorted(wish, wish) < free[wish]
        part[left[order[taken]]] = wish[taken]
        free -= np.bincount(wish[taken], minlength=len(free))
        left = left[order[~taken]]
        tried[left] += 1
    return part


def cut_graph(points: np.ndarray, links: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut the graph of ``links`` (row i: the neighbours of point i) into ``parts`` of like size.

    It starts from balanced clusters. Then every point moves to the part that holds most of
    its neighbours and has room, again and again.
    """
    n, room = len(points), -(-len(points) * 11 // (parts * 10))
    part = _fill(points @ points[rng.permutation(n)[:parts]].T, room)
    for _ in range(5):
        centres = np.stack([points[part == p].mean(axis=0) if (part == p).any() else points[0] for p in range(parts)])
        part = _fill(points @ centres.T, room)
    source, target = np.repeat(np.arange(n), links.shape[1]), links.ravel()
    for _ in range(15):
        votes = rng.random((n, parts)).astype(np.float32) / 100
        np.add.at(votes, (source, part[target]), 1)
        np.add.at(votes, (target, part[source]), 1)
        votes[np.arange(n), part] += 0.5
        part = _fill(votes, room)
    return part


class Router:
    """A classifier with one hidden layer that tells the probable parts of a vector."""

    def __init__(self, inputs: np.ndarray, shares: np.ndarray, rng: np.random.Generator):
        """Learn the ``shares`` of each part in the neighbours of the ``inputs``."""
        d, parts = inputs.shape[1], shares.shape[1]
        self.weights = [rng.normal(0, 2 / d**0.5, (d, _HIDDEN)).astype(np.float32), np.zeros(_HIDDEN, np.float32),
                        np.zeros((_HIDDEN, parts), np.float32), np.zeros(parts, np.float32)]
        mean, spread = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(_PASSES):
            for rows in np.array_split(rng.permutation(len(inputs)), -(-len(inputs) // 256)):
                hidden = np.maximum(inputs[rows] @ self.weights[0] + self.weights[1], 0)
                odds = hidden @ self.weights[2] + self.weights[3]
                guess = np.exp(odds - odds.max(axis=1, keepdims=True))
                error = (guess / guess.sum(axis=1, keepdims=True) - shares[rows]) / len(rows)
                back = (error @ self.weights[2].T) * (hidden > 0)
                step += 1
                for i, slope in enumerate((inputs[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
                    mean[i] = 0.9 * mean[i] + 0.1 * slope
                    spread[i] = 0.999 * spread[i] + 0.001 * slope**2
                    self.weights[i] -= 0.003 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.999**step)) + 1e-8)

    def odds(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.weights[0] + self.weights[1], 0) @ self.weights[2] + self.weights[3]


class Partitions:
    """Learned parts of a set of vectors. ``longest`` is the greatest length of all vectors."""

    def __init__(self, sample: np.ndarray, longest: float, count: int, recall: float = RECALL):
        self.longest, self.router = longest or 1.0, None
        rng = np.random.default_rng(0)
        sample = sample[rng.permutation(len(sample))]
        seen, unseen = self._placed(sample[::2]), self._placed(sample[1::2])
        self.parts = max(1, len(seen) // _PART_SAMPLE)
        self.visits = self.parts
        if self.parts == 1:
            return
        links = nearest(seen, seen, _LINKS, skip_self=True)
        part = cut_graph(seen, links, self.parts, rng)
        asked = self._asked(sample[::2])
        wanted = np.concatenate([np.column_stack([links, np.arange(len(seen))]), nearest(seen, asked, _LINKS + 1)])
        shares = np.zeros((len(wanted), self.parts), np.float32)
        np.add.at(shares, (np.repeat(np.arange(len(wanted)), wanted.shape[1]), part[wanted].ravel()), 1 / wanted.shape[1])
        self.router = Router(np.concatenate([seen, asked]), shares, rng)

        # The visits that the wanted recall needs among vectors that took no part in learning.
        queries = self._asked(sample[1::2][:512])
        home = self.router.odds(unseen).argmax(axis=1)
        turn = np.argsort(np.argsort(-self.router.odds(queries), axis=1), axis=1)
        turns = np.take_along_axis(turn, home[nearest(unseen, queries, min(count + 1, len(unseen)))], axis=1)
        self.visits = int(np.quantile(turns, recall, method="higher")) + 1

    def _placed(self, vectors: np.ndarray) -> np.ndarray:
        short = vectors / self.longest
        return np.column_stack([short, np.sqrt(np.maximum(0, 1 - (short**2).sum(axis=1)))]).astype(np.float32)

    def _asked(self, vectors: np.ndarray) -> np.ndarray:
        # The largest component goes first, so that no square overflows or vanishes.
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        scaled /= np.sqrt((scaled**2).sum(axis=1, keepdims=True))
        return np.column_stack([scaled, np.zeros(len(vectors))]).astype(np.float32)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The part that each vector is in, as a column."""
        if self.router is None:
            return np.zeros((len(vectors), 1), np.int64)
        return self.router.odds(self._placed(vectors)).argmax(axis=1)[:, None]

    def route(self, vectors: np.ndarray) -> np.ndarray:
        """The parts that each query visits."""
        if self.router is None:
            return np.zeros((len(vectors), 1), np.int64)
        return np.argsort(-self.router.odds(self._asked(vectors)), axis=1)[:, : self.visits]


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _with_parts(df: DataFrame, parts_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``df`` with the array ``parts`` that ``parts_of`` gives its vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = parts_of(_matrix(batch.column("vector"))) if len(batch) else np.zeros((0, 1), np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(parts) + 1) * parts.shape[1], pa.int32()), pa.array(parts.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "parts"])

    return df.mapInArrow(run, StructType([*df.schema, StructField("parts", ArrayType(IntegerType()))]))


class _Best:
    """The nearest vectors so far of the queries of one cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int):
        self.ids, self.vectors, self.count = ids, vectors, count
        self.query, self.score, self.near = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.least = np.full(len(ids), -np.inf)

    def add(self, vectors: np.ndarray, ids: pa.ListArray) -> None:
        """Compare all queries with ``vectors``; each stands for all its ``ids``."""
        step = max(self.count, _CELL_SCORES // max(1, len(self.ids)))
        for at in range(0, len(vectors), step):
            scores = self.vectors @ vectors[at : at + step].T
            least = self.least
            if scores.shape[1] > self.count and np.isinf(least).any():
                least = np.maximum(least, np.partition(scores, -self.count, axis=1)[:, -self.count])
            query, vector = np.nonzero(scores >= least[:, None])
            copies = ids[at : at + step].take(pa.array(vector))
            n = copies.value_lengths().to_numpy(zero_copy_only=False)
            self.query = np.concatenate([self.query, np.repeat(query, n)])
            self.score = np.concatenate([self.score, np.repeat(scores[query, vector], n)])
            self.near = np.concatenate([self.near, copies.flatten().to_numpy(zero_copy_only=False)])
            order = np.lexsort((self.near, -self.score, self.query))
            first = np.searchsorted(self.query[order], np.arange(len(self.ids)))
            order = order[np.arange(len(order)) - first[self.query[order]] < self.count]
            self.query, self.score, self.near = self.query[order], self.score[order], self.near[order]
            ends = np.searchsorted(self.query, np.arange(len(self.ids)), side="right")
            full = np.bincount(self.query, minlength=len(self.ids)) >= self.count
            self.least[full] = self.score[ends[full] - 1]

    def batch(self) -> pa.RecordBatch:
        edges = np.searchsorted(self.query, np.arange(len(self.ids) + 1))
        pairs = pa.StructArray.from_arrays([pa.array(0.0 - self.score), pa.array(self.near)], ["below", "vec_id"])
        return pa.RecordBatch.from_arrays([pa.array(self.ids), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pairs)], ["query_id", "found"])


def _search_cells(count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the queries of each cell with its vectors. Rows come by cell, queries first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, best, queries = None, None, []
        for batch in batches:
            cells, ids = batch.column("cell").to_numpy(), batch.column("ids")
            vectors, asks = _matrix(batch.column("vector")), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.append(True, (cells[1:] != cells[:-1]) | (asks[1:] != asks[:-1])))
            for start, stop in zip(edges.tolist(), [*edges[1:].tolist(), len(cells)]):
                if cells[start] != cell:
                    if best is not None:
                        yield best.batch()
                    cell, best, queries = cells[start], None, []
                if asks[start]:
                    queries.append((ids[start:stop].flatten().to_numpy(), vectors[start:stop]))
                elif queries:
                    if best is None:
                        best = _Best(*map(np.concatenate, zip(*queries)), count)
                    best.add(vectors[start:stop], ids[start:stop])
        if best is not None:
            yield best.batch()

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, key: str = "vec_id",
                       vector: str = "embedding", recall: float = RECALL, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """For each row of ``queries``, the ``count`` rows of ``vectors`` with the largest inner product.

    Returns ``(query_id, rank, vec_id, score)``, nearest first, ties to the smaller id. Scores
    are exact, in double precision; about ``recall`` of the nearest rows are found, or more.
    Rows with the query's own id are left out. The classifier is fitted on at most about
    ``sample_rows`` vectors, but all are searched.

    Rows without a key, and vectors that are null, empty or zero, hold a null or a number
    that is not finite, or have another length than most, take no part. Equal vectors are
    compared once, however many rows have them; repeated rows count once. An id that stands
    for several vectors is found with each, and asks with the smallest of them. Other columns
    are ignored, and an empty table gives an empty result.
    """
    def sound(df: DataFrame) -> DataFrame:
        v = F.col(vector)
        fit = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return df.select(F.col(key).cast("bigint").alias("id"), v.alias("vector")).where(fit & F.col("id").isNotNull())

    known = sound(vectors)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    widths = known.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest"))
    common = widths.orderBy(F.desc("n"), "width").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width = F.size("vector") == common["width"]

    # A query needs the smallest ids of a vector only, one more than wanted because of its own.
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    distinct = store(
        known.where(width).withColumn("place", place).where(F.col("place") <= count + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")), "distinct-vectors")
    chance = F.shiftrightunsigned(F.xxhash64(F.get("ids", F.lit(0))), 11) / float(1 << 53)
    drawn = distinct.withColumn("chance", chance).where(F.col("chance") < 1.1 * sample_rows / common["n"] + 1e-9)
    sample = _matrix(drawn.orderBy("chance").limit(sample_rows).select("vector").toArrow()["vector"].combine_chunks())
    parts = Partitions(sample, common["longest"], count, recall)

    placed = _with_parts(distinct, parts.home).select(F.get("parts", F.lit(0)).alias("part"), "ids", "vector")
    asked = sound(queries).where(width).groupBy("id").agg(F.min("vector").alias("vector"))
    routed = store(_with_parts(asked, parts.route), "routed-queries").select(
        F.explode("parts").alias("part"), F.array("id").alias("ids"), "vector")

    # A cell holds vectors of one part and queries that visit it; large parts have several.
    here = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}
    visits = {r["part"]: r["count"] for r in routed.groupBy("part").count().collect()}
    most = min(_CELL_VECTORS, 2 * -(-sum(here.values()) // parts.parts))
    layout, cells = [], 0
    for part, n in sorted(here.items()):
        rows, columns = -(-n // most), -(-visits.get(part, 0) // _CELL_QUERIES)
        layout.append((part, cells, rows, columns))
        cells += rows * columns
    grid = F.broadcast(vectors.sparkSession.createDataFrame(layout, "part int, first int, n_rows int, n_columns int"))
    turn = F.shiftrightunsigned(F.xxhash64("ids"), 1)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)).alias("other")
    of_vectors = placed.join(grid.where("n_columns > 0"), "part").select("*", each("n_columns")).select(
        (F.col("first") + turn % F.col("n_rows") * F.col("n_columns") + F.col("other")).cast("int").alias("cell"),
        F.lit(False).alias("asks"), "ids", "vector")
    of_queries = routed.join(grid, "part").select("*", each("n_rows")).select(
        (F.col("first") + F.col("other") * F.col("n_columns") + turn % F.col("n_columns")).cast("int").alias("cell"),
        F.lit(True).alias("asks"), "ids", "vector")
    found = (
        of_vectors.unionByName(of_queries).repartitionById(max(1, cells), "cell").sortWithinPartitions("cell", F.desc("asks"))
        .mapInArrow(_search_cells(count + 1), "query_id bigint, found array<struct<below: double, vec_id: bigint>>"))
    merged = found.groupBy("query_id").agg(F.flatten(F.collect_list("found")).alias("found"))
    others = F.filter("found", lambda x: x["vec_id"] != F.col("query_id"))
    return merged.select("query_id", F.posexplode(F.slice(F.array_sort(others), 1, count)).alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), (-F.col("near.below")).alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
