"""Byte-level BPE encoding by a corpus-wide shuffle of distinct words.

Texts repeat the same words over and over, so a corpus is encoded word by word:

1. every block of texts is split into pre-tokens, and each text is kept as the
   positions of its words in the block's own word list;
2. the word lists are shuffled by word, and each distinct word of the corpus is
   encoded once;
3. the ids return to their blocks, where the texts are put together again.

Word lists travel packed and compressed, so the shuffles stay far smaller than
the texts.  Decoding joins ids with the table of token bytes.
"""

from __future__ import annotations

import base64
import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.llm import pretokens as pre
from saldo.session import cut_lineage

_TEXTS = -1
_ZSTD = pa.Codec("zstd", compression_level=9)
_PACKED = T.StructType(
    [T.StructField("block", T.LongType()), T.StructField("bucket", T.IntegerType()), T.StructField("n", T.LongType())]
    + [T.StructField(name, T.BinaryType()) for name in ("places", "sizes", "body")]
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@functools.lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding("corpus", pat_str=pre.SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def _pack_ints(values: np.ndarray) -> bytes:
    """Small integers, byte planes apart, which compresses better."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return _ZSTD.compress(planes.tobytes(), asbytes=True)


def _unpack_ints(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, codec="zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _binary(ends: np.ndarray, data: bytes | pa.Buffer) -> pa.Array:
    """Binary values that lie one after another in ``data``."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _ids_to_ipc(ids: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("id", ids.type)])) as out:
        out.write_batch(pa.RecordBatch.from_arrays([ids], names=["id"]))
    return sink.getvalue().to_pybytes()


def _words_of(key: str) -> list[str]:
    """Pre-tokens of a piece; a piece in other scripts stays whole, as the
    tokenizer library's own Unicode tables must split it."""
    piece = pre.piece_of(key)
    return pre.pretokens(piece) if piece and pre.is_plain(piece) else [piece]


def _split_block(block: int, ids: pa.Array, texts: pa.Array, buckets: int) -> pa.RecordBatch:
    """One block as packed rows: its texts as word positions, then its distinct
    words by hash bucket."""
    keys, codes, ends = pre.cut(texts)
    places: dict[str, int] = {}
    split = [[places.setdefault(w, len(places)) for w in _words_of(k)] for k in keys]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    flat = np.array([p for s in split for p in s], np.int64)
    sequence = flat[pre.gather((np.cumsum(sizes) - sizes)[codes], sizes[codes])]
    per_text = np.diff(np.cumsum(sizes[codes])[ends - 1], prepend=0)
    # Frequent words get the small numbers, which makes the positions compress well.
    by_use = np.argsort(-np.bincount(sequence, minlength=len(places)), kind="stable")
    number = np.empty(len(by_use), np.int64)
    number[by_use] = np.arange(len(by_use))
    rows = [(block, _TEXTS, len(sequence), _pack_ints(number[sequence]), _pack_ints(per_text), _ids_to_ipc(ids))]
    words = [w.encode() for w in places]
    words = [words[i] for i in by_use.tolist()]
    bucket = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
    order = np.argsort(bucket, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
        own = [words[i] for i in at.tolist()]
        sizes = np.fromiter(map(len, own), np.int64, len(own))
        body = _ZSTD.compress(b"".join(own), asbytes=True)
        rows.append((block, int(bucket[at[0]]), len(own), _pack_ints(np.diff(at, prepend=0)), _pack_ints(sizes), body))
    return _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=_PACKED.names)


def _encode_words(ranks: str):
    """Answer every packed word list with the ids of its words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        bucket = None
        for b in batches:
            for row in b.to_pylist():
                if row["bucket"] != bucket:  # rows come bucket by bucket, and no word is in two
                    bucket, known = row["bucket"], {}
                sizes = _unpack_ints(row["sizes"], row["n"])
                body = pa.decompress(row["body"], int(sizes.sum()), codec="zstd", asbytes=True)
                ends = np.cumsum(sizes).tolist()
                ids = []
                for start, end in zip([0, *ends], ends):
                    word = body[start:end]
                    if (got := known.get(word)) is None:
                        got = known[word] = np.array(_encoding(ranks).encode_ordinary(word.decode()), "<u4").tobytes()
                    ids.append(got)
                flat = np.frombuffer(b"".join(ids), "<u4")
                counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                yield _batch([(row["block"], bucket, row["n"], row["places"], _pack_ints(counts), _pack_ints(flat))])

    return encode


def _assemble(table: pa.Table) -> pa.Table:
    """Put the texts of one block together from its words' ids."""
    rows = table.to_pylist()
    texts = next(r for r in rows if r["bucket"] == _TEXTS)
    places, counts, flats = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for r in rows:
        if r["bucket"] != _TEXTS:
            places.append(np.cumsum(_unpack_ints(r["places"], r["n"])))
            counts.append(_unpack_ints(r["sizes"], r["n"]))
            flats.append(_unpack_ints(r["body"], int(counts[-1].sum())))
    place, count = np.concatenate(places), np.concatenate(counts)
    words = _binary(4 * np.cumsum(count), np.concatenate(flats).astype("<u4").tobytes())
    row_of = np.empty(len(place), np.int64)
    row_of[place] = np.arange(len(place))
    taken = words.take(pa.array(row_of[_unpack_ints(texts["places"], texts["n"])]))
    ends = np.frombuffer(taken.buffers()[1], np.int32)[: len(taken) + 1] if len(taken) else np.zeros(1, np.int32)
    ids = pa.ipc.open_stream(texts["body"]).read_all().column(0)
    ends = ends[np.cumsum(_unpack_ints(texts["sizes"], len(ids)))]
    encoded = _binary(ends, taken.buffers()[2] or b"")
    return pa.table([ids, pa.array(np.diff(ends, prepend=0) // 4, pa.int64()), encoded], names=["doc_id", "n_tokens", "ids"])


def encode(spark: SparkSession, docs: DataFrame, ranks: str, block_bytes: int = 32_000_000, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens (long) and ids (binary: little-endian unsigned
    32-bit integers), one row per row of ``docs``.  ``ranks`` is the path of a
    rank file on every machine.  Ids equal those that the tiktoken library gives
    without special tokens.  A null text is empty and has no ids; doc_id may be
    null or repeat.  ``block_bytes`` bounds the text that one task holds.  With
    ``decoded`` the ids are decoded again as ``decode`` does, in the same worker.
    """
    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []
        for b in batches:
            held.append(b)
            if sum(h.nbytes for h in held) >= block_bytes:
                for out in blocks(held, block):
                    yield out
                    block += 1
                held = []
        yield from blocks(held, block)

    def blocks(held: list[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        done = 0
        for texts in pre.text_slices(table.column(1), block_bytes):
            yield _split_block(block, table.column(0).slice(done, len(texts)).combine_chunks(), texts, buckets)
            done, block = done + len(texts), block + 1

    packed = cut_lineage(docs.select("doc_id", "text").mapInArrow(split, _PACKED), spark, "word_lists", compression="zstd")
    words = packed.where(F.col("bucket") != _TEXTS).repartition("bucket").sortWithinPartitions("bucket")
    answers = words.mapInArrow(_encode_words(ranks), _PACKED)
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]
    )
    if decoded:
        schema = schema.add("decoded", T.BinaryType())

    def assemble(table: pa.Table) -> pa.Table:
        out = _assemble(table)
        if not decoded:
            return out
        tokens = _token_bytes(ranks)
        parts = [_decoded(out["ids"].slice(start, 1000), tokens) for start in range(0, len(out), 1000)]
        return out.append_column("decoded", pa.chunked_array(parts, pa.binary()))

    return packed.where(F.col("bucket") == _TEXTS).unionByName(answers).groupBy("block").applyInArrow(assemble, schema)


def _token_bytes(ranks: str) -> pa.Array:
    by_rank = {rank: token for token, rank in read_ranks(ranks).items()}
    return pa.array([by_rank.get(i) for i in range(max(by_rank) + 1)], pa.binary())


def _decoded(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The bytes of each value of ``ids``, every id joined with its token's bytes."""
    ids = ids.to_pylist()
    ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)
    taken = tokens.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
    bounds = np.frombuffer(taken.buffers()[1], np.int32) if len(taken) else np.zeros(1, np.int32)
    return _binary(bounds[ends], taken.buffers()[2] or b"")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded`` (binary, the UTF-8 text) to rows with ``ids`` as ``encode``
    gives them, by joining every id with the token-byte table of the rank file,
    which each task holds (its size is that of the vocabulary)."""
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])
    at = encoded.columns.index("ids")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_bytes(ranks)
        for b in batches:
            for part in (b.slice(start, 1000) for start in range(0, b.num_rows, 1000)):
                yield pa.RecordBatch.from_arrays([*part.columns, _decoded(part.column(at), tokens)], names=schema.names)

    return encoded.mapInArrow(join, schema)
