"""Aligning the tokens that two tokenizers cut the same text into.

Both tokenizers cut the bytes of a text.  Offsets where both end a token split
the text into groups that stand for each other, and tokens whose byte ranges
overlap are linked.  Neither tokenizer joins anything over a single space
between visible characters, so each distinct piece of text is aligned once.

How many documents of the whole corpus hold a link is counted by Spark: every
block of texts sends each of its distinct links once, and gets the totals back.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.llm import pretokens as pre
from saldo.llm.pair_merges import byte_symbols
from saldo.llm.tokenizers_json import PieceEncoder
from saldo.session import cut_lineage


def gallop(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For every value of ``wanted`` the index of the first of the ascending
    ``ends`` that is not smaller, looking from ``start`` on.

    Steps double until they pass the value, then halve.  No value may lie after
    the last end or be reached before its start.
    """
    low, high = start.copy(), start.copy()
    step = 1
    short = np.flatnonzero(ends[high] < wanted)
    while len(short):
        low[short] = high[short] + 1
        high[short] = np.minimum(high[short] + step, len(ends) - 1)
        short = short[ends[high[short]] < wanted[short]]
        step *= 2
    apart = np.flatnonzero(low < high)
    while len(apart):
        middle = (low[apart] + high[apart]) // 2
        less = ends[middle] < wanted[apart]
        low[apart[less]] = middle[less] + 1
        high[apart[~less]] = middle[~less]
        apart = apart[low[apart] < high[apart]]
    return low


def align(ends_a: np.ndarray, ends_b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray):
    """Common ends and overlaps of two tokenisations of the same bytes.

    ``ends_a`` and ``ends_b`` are the byte offsets where tokens end, over many
    texts laid end to end; ``starts_a`` and ``starts_b`` hold each text's first
    token.  The shorter list is searched in the longer one.  Returned are the
    positions in both lists of the common ends, and those of every two tokens
    that overlap.
    """
    if len(ends_a) > len(ends_b):
        b, a, link_b, link_a = align(ends_b, ends_a, starts_b, starts_a)
        return a, b, link_a, link_b
    text = np.repeat(np.arange(len(starts_a)), np.diff(starts_a, append=len(ends_a)))
    rank = gallop(ends_a, ends_b, starts_b[text])
    common = ends_b[rank] == ends_a
    first = np.concatenate([[0], (rank + common)[:-1]])  # where the token before left off
    overlaps = rank - first + 1
    return np.flatnonzero(common), rank[common], np.repeat(np.arange(len(ends_a)), overlaps), pre.gather(first, overlaps)


class Aligner:
    """Aligns distinct pieces of text and remembers a bounded number of them.

    Each has its token numbers, groups as text, and links (a << 32 | b).  A piece
    that B does not give back byte by byte is marked as ``lossy``; A always does.
    """

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str, max_pieces: int = 300_000):
        from sentencepiece import SentencePieceProcessor

        self.a = PieceEncoder(byte_tokenizer)
        self.a.library.encode_special_tokens = True  # their strings in a text are ordinary text
        size = {s: 1 for s in byte_symbols()}
        names = [self.a.library.id_to_token(i) for i in range(self.a.library.get_vocab_size())]
        self.sizes_a = np.array([sum(size.get(c, len(c.encode())) for c in n) for n in names])
        self.b = SentencePieceProcessor(model_file=piece_tokenizer)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        if any("▁" in n.lstrip("▁") or "\n" in n for n in names):
            raise ValueError("the piece vocabulary joins words, so texts cannot be cut at spaces")
        self.space = self.b.piece_to_id("▁")
        self.sizes_b = np.array([*map(len, self.bytes_b)])
        #: Every id as text with what may follow it: another of its side, the other side, or the next group.
        ids = [*map(str, range(max(len(self.sizes_a), len(self.sizes_b))))]
        self.inner, self.last_a, self.last_b = (np.array([i + mark for i in ids], object) for mark in ",|;")
        self.max_pieces = max_pieces
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        #: For each piece: A tokens, B tokens, groups, links, lossy.
        self.numbers = np.empty((0, 5), np.int64)
        self.first_link = np.empty(0, np.int64)
        self.links = np.empty(0, np.int64)

    def _pieces_b(self, texts: list[str]) -> list[list[int]]:
        """B's ids; B adds a space itself, which is taken away where there was none."""
        found = self.b.encode([t[1:] if t[:1] == " " else t for t in texts], num_threads=1)
        for i, t in enumerate(texts):
            if t[:1] != " ":
                found[i] = found[i][1:]
            elif t == " ":
                found[i] = [self.space]
        return found

    def _learn(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Align the pieces of ``keys`` and return their numbers and links."""
        texts = [pre.piece_of(k) for k in keys]
        flat_a, n_a = self.a.encode(keys)
        b = self._pieces_b(texts)
        flat_b, n_b = np.fromiter(itertools.chain.from_iterable(b), np.int64), np.array([*map(len, b)], np.int64)
        lossy = np.zeros(len(keys), np.int64)
        if b"".join(map(self.bytes_b.__getitem__, flat_b.tolist())) != "".join(texts).encode():
            lossy[:] = [b"".join(map(self.bytes_b.__getitem__, ids)) != t.encode() for t, ids in zip(texts, b)]
            flat_a, flat_b = flat_a[np.repeat(lossy == 0, n_a)], flat_b[np.repeat(lossy == 0, n_b)]
            n_a, n_b = n_a * (1 - lossy), n_b * (1 - lossy)
        starts_a, starts_b, held = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b, n_a > 0
        at_a, at_b, link_a, link_b = align(np.cumsum(self.sizes_a[flat_a]), np.cumsum(self.sizes_b[flat_b]), starts_a[held], starts_b[held])
        piece = np.repeat(np.arange(len(keys)), n_a)
        n_groups, n_links = np.bincount(piece[at_a], minlength=len(keys)), np.bincount(piece[link_a], minlength=len(keys))
        # Groups as text: A's ids of a group come after B's of the groups before, and the other way round.
        words = np.empty(len(flat_a) + len(flat_b), object)
        for flat, ends, others, last in ((flat_a, at_a, np.concatenate([[0], at_b + 1]), self.last_a), (flat_b, at_b, np.append(at_a + 1, 0), self.last_b)):
            group = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
            marked = self.inner[flat]
            marked[ends] = last[flat[ends]]
            words[np.arange(len(flat)) + others[group]] = marked
        words, ends = words.tolist(), np.cumsum(n_a + n_b).tolist()
        self.groups += ["".join(words[i:j]) for i, j in zip([0, *ends], ends)]
        self.known.update(zip(keys, range(len(self.known), len(self.known) + len(keys))))
        return np.stack([n_a, n_b, n_groups, n_links, lossy], 1), flat_a[link_a].astype(np.int64) << 32 | flat_b[link_b]

    def pieces(self, keys: list[str]) -> np.ndarray:
        """Where the pieces of ``keys`` are remembered; new ones are aligned first."""
        if len(self.known) > self.max_pieces:
            self._forget()
        new = [k for k in keys if k not in self.known]
        if new:
            # In portions, as the tokenizers' own records of a text are large.
            numbers, links = zip(*[self._learn(new[i : i + 16_384]) for i in range(0, len(new), 16_384)])
            self.numbers, self.links = np.concatenate([self.numbers, *numbers]), np.concatenate([self.links, *links])
            self.first_link = np.cumsum(self.numbers[:, 3]) - self.numbers[:, 3]
        return np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))


@functools.lru_cache(maxsize=1)
def aligner(byte_tokenizer: str, piece_tokenizer: str) -> Aligner:
    """The process's aligner for two tokenizer files."""
    return Aligner(byte_tokenizer, piece_tokenizer)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of ``times`` for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


def _align_texts(own: Aligner, texts: pa.Array):
    """Numbers (A and B tokens, groups, links) and groups of every text; the
    distinct links of all texts; and, text by text, positions in these with how
    often the text holds each."""
    spaced = pa.compute.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type))
    keys, codes, ends = pre.cut(spaced)
    at = own.pieces(keys)
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    void = np.bincount(text, own.numbers[at, 4][codes], len(texts)) > 0
    void |= pa.compute.equal(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    held = ~void[text] & (own.numbers[at, 0] > 0)[codes]
    text, codes = text[held], codes[held]
    numbers = np.stack([np.bincount(text, own.numbers[at, i][codes], len(texts)) for i in range(4)], 1).astype(np.int64)
    words = np.array([own.groups[i] for i in at.tolist()], object)[codes]
    cuts = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
    groups = ["".join(words[a:b].tolist())[:-1] for a, b in zip(cuts, cuts[1:])]

    pair, times = _summed(text * len(keys) + codes, np.ones(len(codes), np.int64))  # distinct pieces of each text
    text, piece = np.divmod(pair, max(1, len(keys)))
    sizes = own.numbers[at, 3]
    links, link = np.unique(own.links[pre.gather(own.first_link[at], sizes)], return_inverse=True)
    place = pre.gather((np.cumsum(sizes) - sizes)[piece], sizes[piece])
    pair, times = _summed(np.repeat(text, sizes[piece]) * len(links) + link[place], np.repeat(times, sizes[piece]))
    text, link = np.divmod(pair, max(1, len(links)))
    return numbers, groups, links, np.searchsorted(text, np.arange(len(texts) + 1)), link, times


#: One row for each document, with its links as positions in its block's list, and
#: one for each block, with that list: ids a and b, and how many documents hold both.
_LISTS = ("links", "times", "a", "b", "held")


def _blocks(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, block_bytes: int) -> DataFrame:
    fields = [("block", T.LongType()), ("doc_id", docs.schema["doc_id"].dataType)]
    fields += [(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")] + [("groups_sha256", T.StringType())]
    schema = T.StructType([T.StructField(*f) for f in fields] + [T.StructField(n, T.ArrayType(T.IntegerType())) for n in _LISTS])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_tokenizer, piece_tokenizer)
        block = TaskContext.get().partitionId() << 32
        lists = pa.list_(pa.int32())
        for batch in batches:
            done = 0
            for texts in pre.text_slices(batch.column(1), block_bytes):
                n = len(texts)
                numbers, groups, links, ends, link, times = _align_texts(own, texts)
                of_text = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (link, times)]
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                columns = [pa.array(np.full(n, block)), batch.column(0).slice(done, n), *map(pa.array, numbers.T), pa.array(digests, pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, *of_text, *[pa.nulls(n, lists)] * 3], names=schema.names)
                held = np.bincount(link, minlength=len(links))
                of_block = [pa.array([x.tolist()], lists) for x in (links >> 32, links & 0xFFFFFFFF, held)]
                nothing = [pa.nulls(1, c.type) for c in columns[1:]]
                yield pa.RecordBatch.from_arrays([pa.array([block]), *nothing, pa.nulls(1, lists), pa.nulls(1, lists), *of_block], names=schema.names)
                block, done = block + 1, done + n

    return docs.select("doc_id", "text").mapInArrow(compute, schema)


def align_documents(spark: SparkSession, docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, block_bytes: int = 4_000_000) -> DataFrame:
    """How the tokens of two tokenizers correspond in every row of ``docs``
    (doc_id, text).

    A is a byte-level tokenizer file and reads a space and the text; B is a
    sentence-piece model that adds this space itself.  Returned are doc_id, the
    numbers of tokens (n_a, n_b), of groups between common ends (n_groups) and of
    overlapping token pairs (n_links); n_best, the links whose id pair is held
    by as many documents as any of their A id; count_sum, the documents that hold
    the id pair, over all links; and groups_sha256, the digest of the groups
    (``a1,a2|b1;a3|b2,b3``).

    Texts that are null, empty or not given back byte by byte by B have
    zeros and an empty digest.  Repeated rows count as documents each; an empty
    table gives an empty result; further columns are ignored.
    """
    stored = cut_lineage(_blocks(docs, byte_tokenizer, piece_tokenizer, block_bytes), spark, "aligned_texts", compression="zstd")
    own = stored.where("a is not null").select("block", F.posexplode(F.arrays_zip("a", "b", "held")).alias("place", "l")).select("block", "place", "l.*")
    counts = own.groupBy("a", "b").agg(F.sum(F.col("held").cast("long")).alias("documents"))
    best = F.max("documents").over(Window.partitionBy("a"))  # at most B's vocabulary meets one id
    counts = counts.withColumn("is_best", F.col("documents") == best)
    totals = own.join(counts, ["a", "b"]).select(F.col("block").alias("of_block"), "place", "documents", "is_best")
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    rows = stored.where("a is null").select("block", "doc_id", *numbers, "groups_sha256", "links", "times")
    schema = T.StructType([*[rows.schema[n] for n in ("doc_id", *numbers)], T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType()), rows.schema["groups_sha256"]])

    def fill(texts: pa.Table, totals: pa.Table) -> pa.Table:
        place = totals["place"].to_numpy()
        documents, is_best = np.zeros((2, len(place)), np.int64)
        documents[place], is_best[place] = totals["documents"].to_numpy(), totals["is_best"].to_numpy()
        links = texts["links"].combine_chunks()
        ends = np.cumsum(pa.compute.list_value_length(links).to_numpy(zero_copy_only=False).astype(np.int64))
        link, times = links.flatten().to_numpy(), texts["times"].combine_chunks().flatten().to_numpy()
        for name, worth in (("n_best", is_best), ("count_sum", documents)):
            total = np.concatenate([[0], np.cumsum(worth[link] * times)])
            texts = texts.append_column(name, pa.array(np.diff(total[ends], prepend=0)))
        return texts.select(schema.names)

    return rows.groupBy("block").cogroup(totals.groupBy("of_block")).applyInArrow(fill, schema)
