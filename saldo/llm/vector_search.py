"""Exact top-k inner products by aggregating sorted lists without random access.

Every block of vectors keeps, for each dimension, its components in order.  A
query reads all lists from their best end, in rounds, and only learns what it
has read.  What a vector has shown so far, with the best and worst that its
unread components can still add, bounds its score from both sides.  Vectors
whose upper bound is under the k-th best lower bound are out; reading stops when
so few are left that their scores are settled in full.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.session import cut_lineage


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): every component x of ``embedding`` as floor(scale * x), a long.
    Vectors that are null or hold a null or non-finite component are left out."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", whole.alias("v"))


class SortedLists:
    """The sorted component lists of a block of vectors, as far as each round reads."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, rounds: int = 4):
        self.vectors, self.ids = vectors, ids
        n = len(vectors)
        order = np.argsort(-vectors, axis=0, kind="stable")
        rank = np.empty_like(order)
        np.put_along_axis(rank, order, np.arange(n)[:, None], axis=0)
        lowest, highest = vectors.min(0), vectors.max(0)
        self.rounds = []
        for depth in (n * r // rounds for r in range(1, rounds)):
            if not depth:
                continue
            from_top, from_bottom = rank < depth, rank >= n - depth
            # An unread component lies between where reading stopped and the far end.
            next_top = np.take_along_axis(vectors, order[depth - 1 : depth], 0)
            next_bottom = np.take_along_axis(vectors, order[n - depth : n - depth + 1], 0)
            upper = np.hstack([np.where(from_top, vectors, next_top), np.where(from_bottom, vectors, next_bottom)])
            lower = np.hstack([np.where(from_top, vectors, lowest), np.where(from_bottom, vectors, highest)])
            self.rounds.append((upper.T.copy(), lower.T.copy()))

    def best(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best vectors for each query, other than its own id, ties to the
        smaller id: positions of query and vector, and the score.

        Positive weights read a list from its top, negative ones from its
        bottom.  Doubles hold integer sums exactly up to 2**53.
        """
        n = len(self.ids)
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        alive = query_ids[:, None] != self.ids
        wanted = np.minimum(k, alive.sum(1))
        for upper, lower in self.rounds if n > k else ():
            least = weights @ lower
            least[~alive] = -np.inf
            bar = np.partition(least, n - k, axis=1)[:, n - k]
            alive &= weights @ upper >= bar[:, None]
            if alive.sum() <= 4 * k * len(queries):
                break
        query, vector = np.nonzero(alive)  # resolve the scores of what is left, and of nothing else
        score = np.concatenate([self.vectors[left] @ q for q, left in zip(queries, alive)])
        order = np.lexsort((self.ids[vector], -score, query))
        starts = np.searchsorted(query[order], np.arange(len(queries)))
        place = np.arange(len(order)) - starts[query[order]]
        order = order[place < wanted[query[order]]]
        return query[order], vector[order], score[order]


def _packed(rows: DataFrame, block: str, blocks: int, name: str) -> DataFrame:
    """Rows (vec_id, v) gathered into ``blocks`` rows of ids and vectors."""
    keyed = rows.withColumn(block, F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)))
    return keyed.groupBy(block).agg(F.collect_list(F.struct("vec_id", "v")).alias(name))


def _each(n: int) -> Column:
    """One row for each of the block numbers under ``n``."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))


def top_k(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int, block: int = 8192, query_block: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` highest inner products of
    every row of ``queries`` with the rows of ``vectors`` (both vec_id, v with
    integer components), ties to the smaller vec_id.

    A query never meets its own vec_id.  With fewer than k candidates all are
    returned.  Repeated rows count each; vectors of another length than the
    query's have no inner product and don't meet it.  Every block of queries
    meets every block of vectors in a task of its own, and only the k best of
    each block go on.
    """
    vectors = cut_lineage(vectors.withColumn("dims", F.size("v")), spark, "vectors")
    queries = cut_lineage(queries.withColumn("dims", F.size("v")), spark, "query_vectors")
    found = None
    for dims in [r.dims for r in queries.select("dims").distinct().where("dims > 0").collect()]:
        own, asked = vectors.where(F.col("dims") == dims), queries.where(F.col("dims") == dims)
        blocks, query_blocks = -(-own.count() // block), -(-asked.count() // query_block)
        if not blocks:
            continue
        asked_blocks = _packed(asked, "q", query_blocks, "queries").withColumn("b", _each(blocks))
        own_blocks = _packed(own, "b", blocks, "vectors").withColumn("q", _each(query_blocks))
        # The copies of the blocks go to the pair's task.  They are far larger than Spark
        # takes them for, so without the hint it may gather them on the driver to broadcast them.
        pairs = asked_blocks.join(own_blocks.hint("merge"), ["q", "b"]).select("queries", "vectors")
        part = pairs.mapInArrow(functools.partial(_search, k), "query_id long, vec_id long, score long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids = rows.field("vec_id").to_numpy()
    return ids, rows.field("v").flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)


def _search(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for i in range(b.num_rows):
            query_ids, queries = _matrix(b.column(0)[i].values)
            ids, vectors = _matrix(b.column(1)[i].values)
            lists = SortedLists(vectors, ids)
            for start in range(0, len(queries), 256):
                part = slice(start, start + 256)
                query, vector, score = lists.best(queries[part], query_ids[part], k)
                columns = [query_ids[part][query], ids[vector], score.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])
