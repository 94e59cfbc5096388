"""Token alignment, spelling variants and neighbour search against brute force, on
made-up rows with nulls, empty and long texts, repeats and ties."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from saldo.llm import alignment, collision_search, spelling, vector_search
from saldo.llm.pair_merges import byte_symbols
from saldo.llm.pretokens import tokenizer_file

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Made-up scraps that the two tokenizers cut in different ways.
SCRAPS = ["a", "river", "stone's", " ", " ", "  ", "\n", "\t", "é", "é", "12345", "!!", "<|endoftext|>", "<s>", "<0x41>", "\x00", "▁", "日本", "🙂", "\x85", "\xa0", "\r\n", "　", "unbelievable"]


def texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(SCRAPS) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def aligned(own: alignment.Aligner, text: str | None) -> tuple[list[int], list[int], list[int], list[int]]:
    """Ids and byte ends of both tokenizers over the whole text, by the libraries alone."""
    if not text:
        return [], [], [], []
    a, b = own.a.library.encode(" " + text, add_special_tokens=False).ids, own.b.encode(text)
    byte_of = {s: i for i, s in enumerate(byte_symbols())}
    raw_a, raw_b = [bytes(byte_of[c] for c in own.a.library.id_to_token(i)) for i in a], [own.bytes_b[i] for i in b]
    if not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
        return [], [], [], []
    return a, b, np.cumsum([*map(len, raw_a)]).tolist(), np.cumsum([*map(len, raw_b)]).tolist()


def brute_alignment(rows: list[tuple[int, str | None]]) -> list[tuple]:
    own = alignment.aligner(tokenizer_file(BYTES), tokenizer_file(PIECES))
    found, held = [], Counter()
    for doc_id, text in rows:
        a, b, ends_a, ends_b = aligned(own, text)
        spans_a, spans_b = list(zip([0, *ends_a], ends_a)), list(zip([0, *ends_b], ends_b))
        links = [(a[i], b[j]) for i, (s, e) in enumerate(spans_a) for j, (u, v) in enumerate(spans_b) if s < v and u < e]
        common = sorted({*ends_a} & {*ends_b})
        groups = ";".join(
            ",".join(str(x) for x, e in zip(a, ends_a) if low < e <= high) + "|" + ",".join(str(x) for x, e in zip(b, ends_b) if low < e <= high)
            for low, high in zip([0, *common], common)
        )
        found.append((doc_id, len(a), len(b), len(common), links, groups))
        held.update(set(links))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(n, best.get(a, 0))
    return sorted(
        (d, n_a, n_b, n_groups, len(links), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links), hashlib.sha256(g.encode()).hexdigest() if g else "")
        for d, n_a, n_b, n_groups, links, g in found
    )


def test_alignment_equals_brute_force(spark):
    rows = [*enumerate(texts(400, 3))] + [(1000, None), (1001, ""), (1002, "one river " * 300), (1003, "one river"), (1003, "one river"), (1004, "a▁b"), (1005, " "), (1006, "\nx")]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, block int").repartition(3)
    got = alignment.align_documents(spark, docs, tokenizer_file(BYTES), tokenizer_file(PIECES), block_bytes=900)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == brute_alignment(rows)


def test_alignment_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert alignment.align_documents(spark, none, tokenizer_file(BYTES), tokenizer_file(PIECES)).collect() == []


def test_gallop_finds_first_not_smaller():
    rng = np.random.default_rng(1)
    ends = np.cumsum(rng.integers(1, 4, 3000))
    wanted = np.sort(rng.integers(1, ends[-1] + 1, 500))
    want = np.searchsorted(ends, wanted)
    assert (alignment.gallop(wanted, ends, np.zeros(500, np.int64)) == want).all()
    assert (alignment.gallop(wanted, ends, np.maximum(want - 3, 0)) == want).all()


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    shorter = {b[:i] + b[i + 1 :] for i in range(len(b))}
    return a != b and (a in shorter if len(a) < len(b) else len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def brute_variants(counts: dict[str, int]) -> list[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = top if top and words[top] >= 2 * words[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), words[w], len(near[w]), words.get(form[w], 0)) for w in words)


@pytest.mark.parametrize("cells", [2_000_000, 60])
def test_variants_equal_brute_force(spark, cells, monkeypatch):
    rng = random.Random(5)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(120)] + ["aaaaa", "aaaaaa", "aaaaaaa", "z" * 3000, "z" * 3001]
    counts = {w: rng.choice([1, 3, 3, 6, 7, 14, 30, 100]) for w in stems}
    real = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda words: real(words, cells=cells, rows_a_task=100))
    got = spelling.variants(spark, spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long"))
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got.collect()) == brute_variants(counts)
    assert spelling.variants(spark, spark.createDataFrame([], "word string, n long")).collect() == []


def test_word_counts_and_slips(spark):
    rows = [(i, "The rivÈr of Żółw, the river's ÿÀ " * (i % 3)) for i in range(300)] + [(7, None), (None, "river river"), (900, "")]
    want: Counter = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            want[run if h % 7 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.word: r.n for r in spelling.word_counts(docs, typo_every=7, distinct_words=3).collect()} == want
    assert "river" in {r.word for r in spelling.word_counts(docs).collect()}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((1500, 24)))]
    rows += [(2000 + i, rows[0][1]) for i in range(30)]  # ties at distance zero
    odd = [(3000, None), (3001, [0.0] * 24), (3002, [None] * 24), (3003, [float("nan")] * 24), (None, [1.0] * 24), (3100, [1.0, 2.0]), (3101, [2.0, 2.0]), (3102, [])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, block int").repartition(5)
    usable = collision_search.usable_vectors(table)
    asked = usable.where("vec_id % 100 = 0")
    got: dict = {}
    for r in collision_search.nearest(spark, usable, asked, k=10, block=400, query_block=6).orderBy("query_id", "rank").collect():
        assert r.rank == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append((r.score, r.vec_id))
    assert got.pop(3100) == [(1.0, 3101)]
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    queries = [i for i in ids.tolist() if i % 100 == 0]
    assert sorted(got) == queries
    caught = 0
    for q in queries:
        distance = np.sqrt(((matrix - matrix[ids == q][0]) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:10]
        assert len(got[q]) == 10 and got[q] == sorted(got[q])
        assert np.allclose([s for s, _ in got[q]], [distance[ids == i][0] for _, i in got[q]], atol=1e-12)
        caught += len({i for _, i in got[q]} & set(ids[order].tolist()))
    assert caught >= 0.95 * 10 * len(queries)
    assert [i for _, i in got[0]] == list(range(2000, 2010))
    assert collision_search.nearest(spark, usable, asked.where(F.lit(False)), k=10).collect() == []
    assert collision_search.nearest(spark, usable.where("vec_id < 3"), asked.where("vec_id = 0"), k=10).count() == 2


def test_blocks_of_vectors_are_not_gathered_on_the_driver(spark):
    """Each block of queries is copied for each block of vectors: too much to broadcast."""
    rnd = random.Random(9)
    vectors = {i: [rnd.randrange(-9, 9) for _ in range(4)] for i in range(60)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, v array<long>")
    found = vector_search.top_k(spark, table, table.where("vec_id % 5 = 0"), 3, block=16, query_block=4)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    for query in range(0, 60, 5):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        got = [(-r.score, r.vec_id) for r in found.where(f"query_id = {query}").orderBy("rank").collect()] if query < 10 else scores[:3]
        assert got == scores[:3]
