"""Spelling variants: words that differ by a single edit, led to the usual form.

A single edit leaves the first or the last half of a word as it was, so words
are brought together under both halves.  What meets there is compared densely:
blocks of words become padded matrices of code points, and the lengths of the
common prefix and suffix of every two rows tell whether one edit separates them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.session import cut_lineage

#: Runs of Latin letters in UTF-8: A to Z, a to z and U+00C0 to U+00FF.
_RUNS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")


def word_counts(docs: DataFrame, typo_every: int | None = None, distinct_words: int = 200_000) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, A to Z lower-cased, and how
    often they occur.

    With ``typo_every``, every so-manyth pair of document and word loses one
    letter, chosen by checksum, which gives a corpus known slips to find.  Tasks
    add up their words before anything is shuffled, and pass on at most about
    ``distinct_words`` at a time.
    """

    def slip(doc_id, word: bytes) -> bytes:
        h = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode() + word)
        if h % typo_every:
            return word
        letters = word.decode()
        at = h % len(letters)
        return (letters[:at] + letters[at + 1 :]).encode()

    def rows(found: Counter) -> pa.RecordBatch:
        words = pa.array(list(found), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                words = Counter(_RUNS.findall(text.as_buffer().to_pybytes().lower() if text.is_valid else b""))
                for word, n in words.items():
                    found[slip(doc_id, word) if typo_every else word] += n
                if len(found) > distinct_words:
                    yield rows(found)
                    found.clear()
        yield rows(found)

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _matrices(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, set flush left and flush right."""
    left = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    back = np.array([w[::-1] for w in words], f"<U{width}").view(np.uint32).reshape(len(words), width)
    return left, back


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first columns agree, for every row of ``a`` with every one of ``b``."""
    differs = np.ones((len(a), len(b), a.shape[1] + 1), bool)
    np.not_equal(a[:, None], b[None], out=differs[:, :, :-1])
    return differs.argmax(2)


def single_edits(a: list[str], b: list[str], short: int, half: int, by_suffix: bool) -> np.ndarray:
    """For every word of ``a`` with every one of ``b``: True if one inserted,
    deleted or replaced letter separates them and the shorter has ``short`` letters.

    Words that share their first ``half`` letters count only where ``by_suffix``
    is False, so that nothing is found twice.  Padding agrees with padding, hence
    the cut at the shorter word's end.
    """
    (left_a, back_a), (left_b, back_b) = _matrices(a, short + 1), _matrices(b, short + 1)
    size_a, size_b = np.array([*map(len, a)])[:, None], np.array([*map(len, b)])[None]
    shorter, longer = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    prefix, suffix = np.minimum(_common(left_a, left_b), shorter), np.minimum(_common(back_a, back_b), shorter)
    same = (prefix == longer) | (shorter != short)
    return ~same & (prefix + suffix >= longer - 1) & ((prefix < half) == by_suffix)


def _compare(table: pa.Table) -> pa.Table:
    """Near words within every tile of ``table``, added up for each word."""
    table = table.sort_by([("tile", "ascending"), ("word", "ascending")])
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    tile, side = table["tile"].to_numpy(), table["side"].to_numpy()  # 0: both blocks are one, 1 and 2: first and second
    short, by_suffix = table["short"].to_numpy(), table["by_suffix"].to_numpy(zero_copy_only=False)
    near, best = np.zeros(len(words), np.int64), np.full(len(words), -1)

    def add(rows: np.ndarray, others: np.ndarray, found: np.ndarray) -> None:
        """Rows are in code-point order, so the first of the largest wins ties."""
        near[rows] += found.sum(1)
        largest = np.where(found, n[others], -1).argmax(1)
        best[rows] = np.where(found.any(1), others[largest], best[rows])

    starts = np.flatnonzero(np.diff(tile, prepend=~tile[:1]))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(words)]):
        if end - start < 2:
            continue
        rows, s = np.arange(start, end), int(short[start])
        one, two = (rows, rows) if not side[start] else (rows[side[rows] == 1], rows[side[rows] == 2])
        if not (len(one) and len(two)):
            continue
        found = single_edits([words[i] for i in one], [words[i] for i in two], s, s // 2, bool(by_suffix[start]))
        add(one, two, found)
        if side[start]:
            add(two, one, found.T)
    kept = np.flatnonzero(near)
    form = best[kept]
    columns = [pa.array([words[i] for i in kept], pa.string()), pa.array(near[kept]), pa.array(n[form]), pa.array([words[i] for i in form], pa.string())]
    return pa.table(columns, names=["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame, cells: int = 2_000_000, rows_a_task: int = 50_000) -> DataFrame:
    """(word, n_near, form, form_n) for every word of ``words`` (word, n; distinct)
    with a neighbour: how many words are one edit away, and the most frequent of
    them (ties: the first in code-point order).

    Words meet in groups that share the first or the last half of their letters.
    A large group is cut into blocks, and every two of its blocks are compared in
    a tile of their own, of at most about ``cells`` matrix cells, so no task
    holds a whole group.
    """
    size = F.length("word")
    # The shorter of two words names the half; a word can be the shorter or the longer one.
    roles = F.explode(F.array(*[F.struct((size - i).alias("short"), F.lit(s).alias("by_suffix")) for i in (0, 1) for s in (False, True)]))
    met = words.select("word", "n", roles.alias("r")).select("word", "n", "r.*").where("short > 0")
    half = F.floor(F.col("short") / 2).cast("int")
    part = F.when(F.col("by_suffix"), F.substring("word", size - half + 1, half)).otherwise(F.substring("word", F.lit(1), half))
    met = met.withColumn("part", part)
    key = ["short", "by_suffix", "part"]
    # Two words of the longer length are neighbours elsewhere, so some word must have the shorter one.
    groups = met.groupBy(*key).agg(F.count("*").alias("members"), F.min(size).alias("least")).where("members > 1 and least = short")
    width = F.greatest(F.lit(1), F.floor(F.sqrt(F.lit(float(cells)) / (F.col("short") + 2))))
    groups = groups.select(*key, F.ceil(F.col("members") / width).cast("int").alias("blocks"))
    placed = met.join(groups, key).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    first, second = F.least("block", "other"), F.greatest("block", "other")
    side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    tiles = placed.select("word", "n", "short", "by_suffix", side.alias("side"), F.xxhash64(*key, first, second).alias("tile"))
    tasks = max(1, words.count() * 4 // rows_a_task)
    found = tiles.groupBy(F.pmod("tile", F.lit(tasks)).alias("task")).applyInArrow(
        lambda table: _compare(table), "word string, n_near long, form_n long, form string"
    )
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))


def variants(spark: SparkSession, counts: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``counts`` (word, n;
    distinct words) with enough letters and occurrences.

    ``form`` is the word's most frequent neighbour, if it is at least ``ratio``
    times as frequent, else null; ``root`` is where the forms lead in the end (the
    word itself without a form).  Null words are left out; an empty table gives an
    empty result.
    """
    words = cut_lineage(counts.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n"), spark, "frequent_words")
    found = words.join(near_words(words), "word", "left")
    usual = F.col("form_n") >= ratio * F.col("n")
    found = found.select("word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n"))
    found = cut_lineage(found, spark, "word_forms")
    # Every step multiplies the count, so chains are short; each pass doubles how far a root looks.
    top = words.agg(F.max("n")).first()[0] or 1
    steps = max(1, int(np.log(top) / np.log(ratio)))
    roots = found.select("word", F.coalesce("form", "word").alias("root"))
    for _ in range(steps.bit_length()):
        roots = cut_lineage(roots, spark, "word_roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root").select("word", F.col("further").alias("root"))
    return found.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
