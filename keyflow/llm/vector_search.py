"""Exact search for the vectors with the largest inner products.

Components are scaled to whole numbers, so scores are exact.  Vectors are taken
by descending length.  Each query keeps the score that a vector must reach to
enter its best ``k``; length times length bounds every inner product (Cauchy and
Schwarz), so a query stops at the first vector that is too short.  For the rest,
vectors are rotated to the main axes of the data: the first coordinates give a
partial sum, the lengths of what remains bound the rest, and only pairs whose
bound reaches the query's score are computed in full.

Queries are held by the tasks in blocks of ``QUERY_BLOCK``, one pass over the
vectors for each block.  A task returns ``k`` vectors per query at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
FIRST_ROWS = 2048
STEP_ROWS = 1024
_EXACT = float(1 << 53)


def whole_vectors(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Rows of floor(scale * x), filled up with zeros to ``width``."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    sizes = np.diff(vectors.offsets.to_numpy())
    row = np.repeat(np.arange(len(vectors)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    result = np.zeros((len(vectors), width))
    result[row, column] = np.floor(scale * vectors.flatten().to_numpy())
    return result


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of a and b, held to the range of 64-bit integers."""
    size = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1)
    if size < _EXACT:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    limits = np.iinfo(np.int64)
    exact = [sum(int(x) * int(y) for x, y in zip(p, q, strict=True)) for p, q in zip(a, b, strict=True)]
    return np.array([min(max(x, limits.min), limits.max) for x in exact], np.int64)


class Queries:
    """A block of queries with the best vectors found for each so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray, k: int):
        self.ids, self.vectors, self.axes, self.k = ids, vectors, axes, k
        self.head = max(1, vectors.shape[1] // 4)
        self.turned, self.rest, self.length = self.turn(vectors)
        self.needed = np.full(len(ids), -np.inf)
        self.found = [np.zeros(0, np.int64)] * 3  # query, vector id, score

    def turn(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        turned = vectors @ self.axes
        return turned[:, :self.head], np.linalg.norm(turned[:, self.head:], axis=1), np.linalg.norm(vectors, axis=1)

    def scan(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Let vectors enter the best of each query."""
        head, rest, length = self.turn(vectors)
        order = np.argsort(-length, kind="stable")
        for begin in range(0, len(order), STEP_ROWS):
            step = order[begin:begin + STEP_ROWS]
            # A little is added to each bound for what floating point rounds off.
            open_ = np.flatnonzero(self.length * length[step[0]] * (1 + 1e-9) + 1 >= self.needed)
            if not len(open_):
                break
            bound = self.turned[open_] @ head[step].T + np.outer(self.rest[open_], rest[step])
            slack = 1 + 1e-9 * np.outer(self.length[open_], length[step])
            query, vector = np.nonzero(bound + slack >= self.needed[open_, None])
            query, vector = open_[query], step[vector]
            other = self.ids[query] != ids[vector]
            query, vector = query[other], vector[other]
            score = np.concatenate([
                products(self.vectors[query[i:i + 65536]], vectors[vector[i:i + 65536]])
                for i in range(0, len(query), 65536)] or [np.zeros(0, np.int64)])
            high = score >= self.needed[query]
            self._keep_best(query[high], ids[vector[high]], score[high])

    def _keep_best(self, *more: np.ndarray) -> None:
        query, vector, score = (np.concatenate(x) for x in zip(self.found, more, strict=True))
        order = np.lexsort((vector, ~score, query))
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.found = [query[best], vector[best], score[best]]
        last = rank == self.k - 1
        self.needed[query[last]] = np.maximum(self.needed[query[last]], score[last])


def _main_axes(vectors: DataFrame, width: int, scale: int) -> np.ndarray:
    """Axes of the data by falling weight: the right singular vectors of all rows."""

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = whole_vectors(batch.column(1), width, scale) / scale
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.mapInArrow(squares, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(width * width)
    total[cells["cell"]] = cells["value"]
    total = total.reshape(width, width)
    if not np.isfinite(total).all():
        return np.eye(width)
    return np.linalg.eigh(total)[1][:, ::-1]


def largest_products(
    vectors: DataFrame, is_query: Column, *, id: str = "vec_id", vector: str = "embedding", k: int = 10, scale: int = 1024
) -> DataFrame:
    """For each query its ``k`` best other rows: (query_id, rank, vec_id, score).

    Scores are inner products of floor(scale * x); ties go to the smaller id, and
    fewer rows come back if there are no more.  Rows take no part if their id or
    vector is null or a component is null or not finite.  Where lengths differ,
    the shorter vector counts as ending in zeros.  Rows that repeat an id are
    candidates each, but never for their own id, and one of them is the query.
    """
    sound = F.col("id").isNotNull() & F.col("v").isNotNull() & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q")).where(sound)
    width, count = rows.agg(F.max(F.size("v")), F.count_distinct(F.when(F.col("q"), F.col("id")))).first()
    schema = "query_id bigint, vec_id bigint, score bigint"
    best = vectors.sparkSession.createDataFrame([], schema)
    width, blocks = max(width or 0, 1), -(-count // QUERY_BLOCK)
    if not blocks:
        return best.select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    rows = rows.select("id", "v", "q")
    axes = _main_axes(rows, width, scale)
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    longest = rows.orderBy(square.desc(), "id").limit(FIRST_ROWS).select("id", "v").toArrow().combine_chunks()
    spark = vectors.sparkSession
    for block in range(blocks):
        asked = (rows.where("q").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
                 .groupBy("id").agg(F.min("v").alias("v")).orderBy("id").toArrow().combine_chunks())
        if not len(asked):
            continue
        queries = Queries(asked.column("id").to_numpy(), whole_vectors(asked.column("v").combine_chunks(), width, scale), axes, k)
        # The longest vectors tell each query early what score it takes.
        queries.scan(longest.column("id").to_numpy(), whole_vectors(longest.column("v").combine_chunks(), width, scale))
        queries.found = [np.zeros(0, np.int64)] * 3
        shared = spark.sparkContext.broadcast(queries)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = shared.value
            mine = Queries(own.ids, own.vectors, own.axes, own.k)
            mine.needed = own.needed.copy()
            for batch in batches:
                if batch.num_rows:
                    mine.scan(batch.column(0).to_numpy(), whole_vectors(batch.column(1), width, scale))
            query, found, score = mine.found
            yield pa.RecordBatch.from_arrays([pa.array(mine.ids[query]), pa.array(found), pa.array(score)], names=["query_id", "vec_id", "score"])

        best = best.unionByName(rows.mapInArrow(search, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    return largest_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
