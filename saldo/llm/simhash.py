"""Near-duplicate documents by SimHash fingerprints and Pigeonring filtering.

A fingerprint is cut into ``max_distance + 3`` segments on a ring.  If two
fingerprints differ in at most ``max_distance`` bits, then from some segment on
every chain of l segments differs in at most l / segments of that budget.  Its
first segments are therefore equal in a few known patterns.  Those patterns are
the shuffle keys, and the chain budgets prune what meets under a key before the
full distance is looked at.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.llm.components import components
from saldo.session import cut_lineage

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_PLACE = 256 * np.arange(8)


def fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash of the word shingles of ``text``; 0 if it has no word."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_digest
    digests = [digest(line[a : b - 1], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :])]
    found = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 8)
    per_byte = np.bincount((found + _PLACE).ravel(), minlength=2048).reshape(8, 256)
    ones = (per_byte @ _BITS_OF_BYTE).ravel()
    return int.from_bytes(np.packbits(2 * ones > len(digests)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every whole text.  A to Z are
    lower-cased, words are separated by ASCII white space, repeated shingles
    count each time.  A null text has no word."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("fingerprint", T.LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = [fingerprint(t.as_py() or "", shingle) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(values, pa.int64())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(compute, schema)


class Ring:
    """Segments, equal-segment patterns and chain budgets for one distance."""

    def __init__(self, max_distance: int, equal: int = 3):
        m = max_distance + equal
        edges = [64 * i // m for i in range(m + 1)]
        segment = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
        budget = [length * max_distance // m for length in range(1, m + 1)]
        # The j-th equal segment of a chain comes at the latest where the budget forces it.
        latest = [next(i for i in range(m) if i + 1 - budget[i] > j) for j in range(equal)]
        offsets = [o for o in itertools.combinations(range(m), equal) if all(a <= b for a, b in zip(o, latest))]
        self.keys: list[int] = []
        chains = []
        for start in range(m):
            ring = [segment[(start + i) % m] for i in range(m)]
            for o in offsets:
                self.keys.append(sum(ring[i] for i in o))
                chains.append([sum(ring[: i + 1]) for i in range(m)])
        self.chains = np.array(chains, np.uint64)
        self.budget = budget

    def near(self, key: np.ndarray | int, difference: np.ndarray) -> np.ndarray:
        """Positions of those pairs, given by key and differing bits, that keep
        all chain budgets; the last budget is that of the full distance."""
        left = np.arange(len(difference))
        key = np.broadcast_to(key, len(difference))
        for length in range(1, len(self.budget)):
            bits = np.bitwise_count(difference[left] & self.chains[key[left], length])
            left = left[bits <= self.budget[length]]
        return left


def _walk(ring: Ring, key: int, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is near each other among ``values``: a star for
    each group, found by walking outwards and never looking back at members."""
    while len(values) > 1:
        seed, values = values[0], values[1:]
        queue = [seed]
        while queue and len(values):
            near = ring.near(key, values ^ queue.pop())
            if len(near):
                yield np.full(len(near), seed), values[near]
                queue.extend(values[near])
                values = np.delete(values, near)


def _links_within(ring: Ring, key: np.ndarray, starts: np.ndarray, sizes: np.ndarray, values: np.ndarray, small: int = 12):
    """Links within each group of ``values``: small groups all together, pair by
    pair at growing distance, and larger ones by walking."""
    values = values.view(np.uint64)
    end = np.repeat(starts + sizes, sizes)
    few = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= small), sizes))
    for step in range(1, small):
        few = few[few + step < end[few]]
        near = few[ring.near(key[few], values[few] ^ values[few + step])]
        yield values[near], values[near + step]
    for s, n in zip(starts[sizes > small].tolist(), sizes[sizes > small].tolist()):
        yield from _walk(ring, int(key[s]), values[s : s + n])


_MET = T.StructType(
    [T.StructField("u", T.LongType()), T.StructField("v", T.LongType()), T.StructField("key", T.IntegerType())]
    + [T.StructField("shared", T.LongType()), T.StructField("part", T.IntegerType())]
)


def _link_batch(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    u, v = (np.concatenate([np.empty(0, np.uint64), *side]).view(np.int64) for side in (zip(*found) if found else ((), ())))
    none = [pa.nulls(len(u), t) for t in (pa.int32(), pa.int64(), pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v), *none], names=_MET.names)


def _meet(ring: Ring, block: int):
    """Link the groups of rows (key, shared, fingerprint), which come in order.
    Groups of over ``block`` rows are passed on in numbered parts instead."""

    def part_batch(rows: np.ndarray, part: int) -> pa.RecordBatch:
        columns = [pa.array(rows[2]), pa.nulls(rows.shape[1], pa.int64()), pa.array(rows[0], pa.int32()), pa.array(rows[1])]
        return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(rows.shape[1], part), pa.int32())], names=_MET.names)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = np.empty((3, 0), np.int64), 0
        for b in itertools.chain(batches, [None]):
            rows = held if b is None else np.hstack([held, np.vstack([c.to_numpy().astype(np.int64) for c in b.columns])])
            if not rows.shape[1]:
                continue
            starts = np.concatenate([[0], np.flatnonzero(np.diff(rows[0]) | np.diff(rows[1])) + 1])
            if b is not None:  # the last group may go on in the next batch
                held, rows, starts = rows[:, starts[-1] :], rows[:, : starts[-1]], starts[:-1]
            if part and len(starts):
                end = starts[1] if len(starts) > 1 else rows.shape[1]
                yield part_batch(rows[:, :end], part)
                rows, starts, part = rows[:, end:], starts[1:] - end, 0
            if len(starts):
                sizes = np.diff(starts, append=rows.shape[1])
                yield _link_batch(list(_links_within(ring, rows[0], starts, sizes, rows[2])))
            while b is not None and held.shape[1] > block:
                yield part_batch(held[:, :block], part)
                held, part = held[:, block:], part + 1

    return meet


def links(spark: SparkSession, prints: DataFrame, max_distance: int, block: int = 20_000) -> DataFrame:
    """(u, v) links between distinct fingerprints, enough to connect all that
    differ in at most ``max_distance`` bits.

    ``prints`` has distinct values in ``fingerprint``.  Fingerprints that share a
    key are compared in one task up to about ``block`` of them; larger groups
    are cut into parts, and every two parts meet in a task of their own.
    """
    ring = Ring(max_distance)
    masks = [k - (1 << 64) if k >> 63 else k for k in ring.keys]
    keys = F.array(*[F.struct(F.lit(i).alias("key"), F.col("fingerprint").bitwiseAND(F.lit(k)).alias("shared")) for i, k in enumerate(masks)])
    rows = prints.select("fingerprint", F.explode(keys).alias("k")).select("k.key", "k.shared", "fingerprint")
    ordered = rows.repartition("key", "shared").sortWithinPartitions("key", "shared")
    met = cut_lineage(ordered.mapInArrow(_meet(ring, block), _MET), spark, "fingerprint_links")
    parts = met.where("v is null")
    found = met.where("v is not null").select("u", "v")
    if parts.isEmpty():
        return found

    def join_parts(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        pairs = _link_batch(list(_walk(ring, int(key[0]), group["u"].to_numpy().view(np.uint64))))
        return pairs.select(["u", "v"]).to_pandas()

    last = parts.groupBy("key", "shared").agg(F.max("part").alias("last"))
    both = parts.join(last, ["key", "shared"]).withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
    both = both.withColumns({"p": F.least("part", "other"), "q": F.greatest("part", "other")})
    return found.unionByName(both.groupBy("key", "shared", "p", "q").applyInPandas(join_parts, "u long, v long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; component_id is the smallest doc_id that links reach,
    its own included.  Texts without words have fingerprint 0 and are linked
    like any other.  Rows with a null doc_id belong to their group without
    naming it (a group of such rows alone has a null component_id); an empty
    table gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, shingle), spark, "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = components(spark, links(spark, distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    groups = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(first, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
