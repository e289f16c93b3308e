"""Nearest vectors by an inverted multi-index.

Each half of the vectors has its own centroids, and a cell is a pair of them, so
a few dozen centroids make a thousand cells. A query takes cells in order of the
summed distances of its halves, which a heap yields one by one, until enough of
all vectors are in them. Vectors of these cells are then ranked by exact distance.

The cells grow in number with the table, so that one holds few vectors. Queries of
neighbouring cells are answered together, and only the cells they ask for are sent.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import bounded_sample, written

#: Centroids of each half, at least and at most, and vectors that they are learnt from (about).
CENTROIDS, MOST_CENTROIDS, TRAINING_VECTORS = 32, 256, 10_000
#: Vectors in a cell, on average, from which more centroids are used.
CELL_ROWS = 60
#: Share of true neighbours that the cells taken must hold, measured on the training vectors.
AIM = 0.96
#: Vectors, and queries, that are compared with each other at a time, about.
GROUP_ROWS = 2_000


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)).clip(0)


def _centroids(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    distinct = np.unique(points, axis=0)
    centres = distinct[rng.choice(len(distinct), min(k, len(distinct)), replace=False)].copy()
    for _ in range(12):
        nearest = _squares(points, centres).argmin(1)
        for j in np.unique(nearest):
            centres[j] = points[nearest == j].mean(0)
    return centres


@dataclass
class MultiIndex:
    """Centroids of both halves, and the share of all vectors that a query looks at."""

    first: np.ndarray
    second: np.ndarray
    share: float

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances to the centroids of either half."""
        at = self.first.shape[1]
        return _squares(vectors[:, :at], self.first), _squares(vectors[:, at:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = self.halves(vectors)
        return a.argmin(1) * len(self.second) + b.argmin(1)

    def nearest_cells(self, a: np.ndarray, b: np.ndarray, sizes: dict[int, int]) -> list[int]:
        """Cells by summed distance until they hold the share of all vectors."""
        order_a, order_b = np.argsort(a), np.argsort(b)
        wanted, out = self.share * sum(sizes.values()), []
        heap = [(a[order_a[0]] + b[order_b[0]], 0, 0)]
        while heap and wanted > 0:
            _, i, j = heapq.heappop(heap)
            cell = int(order_a[i] * len(b) + order_b[j])
            if cell in sizes:
                out.append(cell)
                wanted -= sizes[cell]
            if j + 1 < len(b):
                heapq.heappush(heap, (a[order_a[i]] + b[order_b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[order_a[i + 1]] + b[order_b[0]], i + 1, 0))
        return out


def fit(vectors: np.ndarray, k: int, centroids: int = CENTROIDS, aim: float = AIM) -> MultiIndex:
    """Learn centroids, and how far to look for ``aim`` of the ``k`` nearest of 200 vectors."""
    rng, half = np.random.default_rng(11), vectors.shape[1] // 2
    index = MultiIndex(_centroids(vectors[:, :half], centroids, rng),
                       _centroids(vectors[:, half:], centroids, rng), 1.0)
    tried = rng.choice(len(vectors), min(200, len(vectors)), replace=False)
    near = np.argsort(_squares(vectors[tried], vectors), 1)[:, 1:k + 1]
    if near.size:
        a, b = index.halves(vectors)
        qa, qb = a[tried], b[tried]
        far = qa[:, a.argmin(1)] + qb[:, b.argmin(1)]
        looked = (far[:, None, :] <= np.take_along_axis(far, near, 1)[:, :, None]).mean(2)
        index.share = float(min(1.0, np.quantile(looked, aim) + 0.01))
    return index


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Neither NULL nor zero, and all parts finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest found of each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored.
    ``score`` is the Euclidean distance of the original vectors in double
    precision; ties go to the smaller vec_id. A query is not its own neighbour.
    NULL and zero vectors, those with NULL or non-finite parts, those without a
    vec_id and those of another length than most take no part. Repeated rows
    count once.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("vector"))
                .where(F.col("vec_id").isNotNull() & usable(F.col("vector"))))
    known = written(clean(vectors).distinct(), "vectors")
    lengths = known.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    none = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if lengths is None:
        return none
    known = known.where(F.size("vector") == lengths["n"])
    asked = clean(queries).where(F.size("vector") == lengths["n"]).distinct()

    sample = bounded_sample(known.select("vector").distinct(), F.to_json("vector"), TRAINING_VECTORS)
    learnt = np.array([row[0] for row in sample.collect()])
    centroids = int(np.clip((known.count() / CELL_ROWS) ** 0.5, CENTROIDS, MOST_CENTROIDS))
    index = fit(learnt[np.lexsort(learnt.T)], k, centroids)

    @F.arrow_udf("int")
    def cell(column: pa.Array) -> pa.Array:
        return pa.array(index.cells(_matrix(column)) if len(column) else [], pa.int32())

    entries = written(known.withColumn("cell", cell("vector")), "index")
    # One row per pair of centroids, at most 65,536. A cell of many vectors is dealt to several groups.
    counts = written(entries.groupBy("cell").count()
                     .withColumn("parts", F.ceil(F.col("count") / GROUP_ROWS).cast("int")), "cells")
    sizes = {row["cell"]: row["count"] for row in counts.collect()}

    @F.arrow_udf("array<int>")
    def cells(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.list_(pa.int32()))
        return pa.array([index.nearest_cells(a, b, sizes)
                         for a, b in zip(*index.halves(_matrix(column)), strict=True)], pa.list_(pa.int32()))

    visits = written(asked.withColumn("cells", cells("vector")).withColumn("home", F.col("cells")[0]), "visits")
    # Queries are put on sheets in order of their nearest cell, so that a sheet asks for few cells.
    homes = (visits.groupBy("home").agg(F.count("*").alias("n"))
             .withColumn("before", F.expr("sum(n) OVER (ORDER BY home) - n")))
    parts = F.broadcast(counts.select("cell", "parts"))
    right = (visits.join(F.broadcast(homes), "home")
             .withColumn("sheet", F.expr(f"(before + pmod(xxhash64(vec_id), n)) div {GROUP_ROWS}"))
             .select("vec_id", "vector", "sheet", F.explode("cells").alias("cell")).join(parts, "cell")
             .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("parts"))
    wanted = right.select(*(F.col(name).alias(name) for name in ("cell", "part", "sheet"))).distinct()
    left = (entries.join(parts, "cell").withColumn("part", F.expr("int(pmod(xxhash64(vec_id), parts))")).drop("parts")
            .join(wanted, ["cell", "part"]))

    def compare(found: pa.Table, asking: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if found.num_rows and asking.num_rows:
            points, ids = _matrix(found["vector"]), found["vec_id"].to_numpy()
            for query, vector in zip(asking["vec_id"].to_pylist(), _matrix(asking["vector"]), strict=True):
                far = np.sqrt(((points - vector) ** 2).sum(1))
                best = _first(far, ids, min(k + 1, len(far)))
                best = best[ids[best] != query][:k]
                out[0] += [query] * len(best)
                out[1] += ids[best].tolist()
                out[2] += far[best].tolist()
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()),
                         "score": pa.array(out[2], pa.float64())})

    keys = ["cell", "part", "sheet"]
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(compare, "query_id long, vec_id long, score double"))
    return (found.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)"))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _first(far: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` smallest distances in order, ties by id."""
    limit = np.partition(far, n - 1)[n - 1]
    near = np.flatnonzero(far <= limit)
    return near[np.lexsort((ids[near], far[near]))][:n]


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of every hundredth vector among all of the ``embeddings`` table."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(table, table.where(F.col("vec_id") % 100 == 0))
