"""Packing tokenised documents into training sequences of bounded length.

Documents are tokenised where they lie; only lengths are shuffled.  Each group
of about ``group_size`` pieces is packed on its own, so the work is spread over
the cluster and at most one half-empty sequence a group is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.llm.tokenizers_json import encoder
from saldo.session import cut_lineage


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token pieces of whole documents: (doc_id, piece, start, length, ids_crc32).

    A document is its token ids and then ``end_id``; only one that is longer
    than ``capacity`` is cut, into full pieces and a last, shorter one.  A null
    text is empty and gives one piece holding just ``end_id``.  ``ids_crc32`` is
    the checksum of the ids as little-endian unsigned 32-bit integers.
    """
    doc_id = docs.schema["doc_id"].dataType
    fields = [("doc_id", doc_id), ("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType())]
    schema = T.StructType([T.StructField(*f) for f in fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            done = 0
            for ids, ends in encoder(tokenizer).ids(b.column(1)):
                sizes = np.diff(ends, prepend=0) + 1
                ids = np.insert(ids, ends, end_id).astype("<u4")
                n = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                at = (np.cumsum(sizes) - sizes)[row] + start
                raw = memoryview(ids.tobytes())
                crc = [zlib.crc32(raw[4 * a : 4 * (a + k)]) for a, k in zip(at.tolist(), length.tolist())]
                columns = [b.column(0).take(pa.array(row + done)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                done += len(sizes)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every item when items of ``lengths`` (1 to
    ``capacity``) go into sequences of ``capacity``.

    Each sequence is filled greedily with the longest items that fit.  Then its
    shortest item is taken back if two unpacked items fit the widened gap more
    tightly.  The lengths still unpacked are bits of one integer, so that both
    searches take a few word-wide operations whatever the number of items.
    """
    order = np.argsort(lengths, kind="stable")
    stacks: dict[int, list[int]] = {}
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        stacks.setdefault(size, []).append(i)
    free = sum(1 << size for size in stacks)
    mirror = sum(1 << (capacity - size) for size in stacks)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(size: int) -> int:
        nonlocal free, mirror
        item = stacks[size].pop()
        if not stacks[size]:
            free ^= 1 << size
            mirror ^= 1 << (capacity - size)
        return item

    def put_back(size: int, item: int) -> None:
        nonlocal free, mirror
        if not stacks[size]:
            free |= 1 << size
            mirror |= 1 << (capacity - size)
        stacks[size].append(item)

    def two_for(gap: int, least: int) -> tuple[int, int] | None:
        """Lengths of two unpacked items whose sum is as near to ``gap`` as can
        be, and over ``least``."""
        for total in range(gap, least, -1):
            pairs = free & (mirror >> (capacity - total))
            while pairs:
                a = pairs.bit_length() - 1
                if 2 * a != total or len(stacks[a]) > 1:
                    return a, total - a
                pairs ^= 1 << a
        return None

    n = 0
    while free:
        held: list[tuple[int, int]] = []
        gap = capacity
        while fits := free & ((1 << (gap + 1)) - 1):
            size = fits.bit_length() - 1
            held.append((size, take(size)))
            gap -= size
        if gap and len(held) > 1 and (two := two_for(gap + held[-1][0], held[-1][0])):
            short = held.pop()
            held += [(size, take(size)) for size in two]
            put_back(*short)
        at = 0
        for size, item in held:
            sequence[item], offset[item] = n, at
            at += size
        n += 1
    return sequence, offset


def pack(spark: SparkSession, pieces: DataFrame, capacity: int, group_size: int = 10_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (long) to ``pieces`` (doc_id, piece,
    length and any other columns), whose lengths are 1 to ``capacity``.

    Offsets leave no gaps.  Ids of any size and null ids stay as they are.  Equal rows are packed as separate pieces.  An empty
    table gives an empty result.
    """
    groups = max(1, -(-pieces.count() // group_size))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        sequence, offset = best_two_fit(rows["length"].to_numpy(), capacity)
        placed = rows.append_column("sequence_id", pa.array((key[0].as_py() << 32) + sequence))
        return placed.append_column("offset", pa.array(offset))

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.groupBy(group).applyInArrow(fill, schema)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenise and pack all ``docs`` (doc_id, text): one row per piece with its
    sequence and place.  The pieces are stored once, as counting and packing
    both read them."""
    return pack(spark, cut_lineage(token_pieces(docs, tokenizer, capacity), spark, "token_pieces"), capacity)
