"""Approximate nearest neighbours by counting collisions on random projections.

Every block of vectors is projected onto random directions and sorted along each
of them.  A query opens a window around its own projection in every sorted array
and widens all of them step by step.  A vector that has fallen into enough
windows is close with high probability, and only then is its distance measured.
The search ends once k measured distances are within the radius that the windows
stand for.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.llm.pretokens import gather
from saldo.session import cut_lineage

#: Share of the windows of half-width r that a vector at distance r falls into
#: on average: a normal variable's chance to lie within one standard deviation.
_AT_RADIUS = 0.6827


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) with ``embedding`` as doubles.  Rows with a null id or vector, a
    null or non-finite component or nothing but zeros are left out."""
    v = F.col("embedding").cast("array<double>")
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(good, F.lit(False))).select("vec_id", v.alias("v"))


class CollisionIndex:
    """Sorted projections of a block of vectors.

    ``margin`` is how many standard deviations under the expected number of
    collisions the threshold lies: 1.7 misses about one in twenty of the vectors
    exactly at the radius, and fewer of the closer ones.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int, margin: float = 1.7, seed: int = 7):
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], projections))
        along = (vectors @ self.directions).T
        self.order = np.argsort(along, axis=1)
        self.sorted = np.take_along_axis(along, self.order, 1)
        spread = np.sqrt(projections * _AT_RADIUS * (1 - _AT_RADIUS))
        self.enough = max(1, int(projections * _AT_RADIUS - margin * spread))

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, growth: float = 1.1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of query and vector, and the distance, of the k nearest found
        for each query.  Rows with the query's id don't count; ties go to the
        smaller id."""
        n, m = len(self.ids), len(self.order)
        centre = queries @ self.directions
        distance = np.full((len(queries), n), np.inf)
        hits = np.zeros((len(queries), n), np.int64)
        open_ = query_ids[:, None] != self.ids
        low = np.stack([np.searchsorted(s, c) for s, c in zip(self.sorted, centre.T)], 1)
        high = low.copy()
        reach = np.maximum(self.sorted[:, -1], centre.max(0)).max() - np.minimum(self.sorted[:, 0], centre.min(0)).min()
        radius = max(reach / 100, np.finfo(float).tiny)
        active = np.arange(len(queries))
        while len(active):
            wide_low = np.stack([np.searchsorted(s, c) for s, c in zip(self.sorted, centre[active].T - radius)], 1)
            wide_high = np.stack([np.searchsorted(s, c, "right") for s, c in zip(self.sorted, centre[active].T + radius)], 1)
            wide_low, wide_high = np.minimum(wide_low, low[active]), np.maximum(wide_high, high[active])
            starts = np.concatenate([wide_low, high[active]], 1)
            sizes = np.concatenate([low[active] - wide_low, wide_high - high[active]], 1)
            place = gather((starts + n * np.tile(np.arange(m), 2)).ravel(), sizes.ravel())
            row = np.repeat(np.arange(len(active)), sizes.sum(1))
            hits[active] += np.bincount(row * n + self.order.ravel()[place], minlength=len(active) * n).reshape(-1, n)
            low[active], high[active] = wide_low, wide_high
            row, vector = np.nonzero((hits[active] >= self.enough) & open_[active])
            query = active[row]
            open_[query, vector] = False
            for part in np.array_split(np.arange(len(query)), 1 + len(query) * queries.shape[1] // 2_000_000):
                distance[query[part], vector[part]] = np.sqrt(((queries[query[part]] - self.vectors[vector[part]]) ** 2).sum(1))
            kth = np.partition(distance[active], k - 1, axis=1)[:, k - 1] if n >= k else np.full(len(active), np.inf)
            active = active[(kth > radius) & open_[active].any(1)]
            active = active[(high[active] - low[active] < n).any(1)]
            radius *= growth
        query, vector = np.nonzero(distance < np.inf)
        order = np.lexsort((self.ids[vector], distance[query, vector], query))
        query, vector = query[order], vector[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        query, vector = query[kept], vector[kept]
        return query, vector, distance[query, vector]


def _packed(rows: DataFrame, per_block: int) -> DataFrame:
    """Rows (vec_id, v) as blocks (ids, v, dims) of up to ``per_block`` vectors of one length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.Table]] = {}

        def block(dims: int) -> pa.RecordBatch:
            rows = pa.concat_tables(held.pop(dims)).combine_chunks()
            ids, v = rows["id"].combine_chunks().to_numpy(), rows["v"].combine_chunks().flatten().to_numpy()
            return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (ids, v)] + [pa.array([dims], pa.int32())], names=["ids", "v", "dims"])

        for b in batches:
            table = pa.Table.from_batches([b]).rename_columns(["id", "v"])
            sizes = pa.compute.list_value_length(table["v"])
            for dims in pa.compute.unique(sizes).to_pylist():
                part = table.filter(pa.compute.equal(sizes, dims))
                while len(part):
                    room = per_block - sum(map(len, held.get(dims, [])))
                    held.setdefault(dims, []).append(part.slice(0, room))
                    part = part.slice(room)
                    if len(part):
                        yield block(dims)
        for dims in list(held):
            yield block(dims)

    return rows.mapInArrow(pack, "ids binary, v binary, dims int")


def _matrix(ids: pa.Scalar, v: pa.Scalar, dims: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(v.as_buffer(), np.float64).reshape(-1, dims)


def _search(k: int, projections: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index, number = None, None
    for b in batches:
        for i in range(b.num_rows):
            dims = b["dims"][i].as_py()
            if index is None or number != b["block"][i].as_py():
                number = b["block"][i].as_py()
                index = CollisionIndex(*_matrix(b["ids"][i], b["v"][i], dims), projections)
            query_ids, queries = _matrix(b["query_ids"][i], b["queries"][i], dims)
            for start in range(0, len(queries), 32):
                part = slice(start, start + 32)
                query, vector, distance = index.nearest(query_ids[part], queries[part], k)
                columns = [query_ids[part][query], index.ids[vector], distance]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int, projections: int = 64, block: int = 4096, query_block: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest vectors found for every
    row of ``queries`` among ``vectors`` (both vec_id, v as doubles), by Euclidean
    distance, ties to the smaller vec_id.

    Every vector is indexed, in blocks that lie apart; each block of queries goes
    to each of them, and only the k best of a block go on.  Distances are exact,
    but a neighbour may be missed (see ``CollisionIndex``).  A query never meets
    rows with its own vec_id.  With fewer than k candidates all are returned;
    repeated rows count each; vectors of another length than the query's don't
    meet it.  Without queries or vectors the result is empty.
    """
    vectors, queries = (cut_lineage(x, spark, "search_vectors") for x in (vectors, queries))
    blocks, query_blocks = (max(1, -(-x.count() // size)) for x, size in ((vectors, block), (queries, query_block)))
    own = _packed(vectors.repartition(blocks), block).withColumn("block", F.monotonically_increasing_id())
    own = cut_lineage(own, spark, "vector_blocks")  # the numbers must not change
    asked = _packed(queries.repartition(query_blocks), query_block).select(F.col("ids").alias("query_ids"), F.col("v").alias("queries"), "dims")
    asked = asked.join(own.select("block", "dims"), "dims").repartition(blocks, "block")
    met = asked.join(own.drop("dims").repartition(blocks, "block"), "block").sortWithinPartitions("block")
    found = met.mapInArrow(functools.partial(_search, k, projections), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
