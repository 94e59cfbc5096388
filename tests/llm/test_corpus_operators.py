"""The corpus operators against brute force, the tokenizer libraries and round
trips, on small made-up rows with nulls, empty texts, repeats and odd characters."""

from __future__ import annotations

import os
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saldo.llm import global_encoding, label_model, licenses, packing, personal_data, quality, revisits, simhash, spot_signatures, token_counts, vector_search
from saldo.llm.pretokens import tokenizer_file
from saldo.llm.tokenizers_json import PieceEncoder

#: Made-up scraps that tokenizers treat in special ways.
SCRAPS = ["a", "bc", " ", " ", "\n", "\t", "é", "E", "'s", "12", "!!", "<|endoftext|>", "İ", "ß", "\x1c", "\x85", "\xa0", "日本", "🙂", "́", "Σ", "\r\n", "\x00", "aaaa"]


def scraps(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(SCRAPS) for _ in range(rng.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: prose, copies, an empty, a null and a very long text."""
    rng = random.Random(2)
    words = ["river", "stone", "the", "of", "walks", "Green", "lamp", "and", "over", "quiet", "market", "seven"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) + "." for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " extra", "", None, "word " * 5000, "日本 🙂 <|endoftext|>  x"]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3).cache()


def texts_of(docs) -> dict:
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_encoder_equals_library(name):
    own = PieceEncoder(tokenizer_file(name), max_pieces=50)
    texts = scraps(3000) + [f"a{chr(c)}b {chr(c)}" for c in range(0x600)]
    want = [e.ids for e in own.library.encode_batch(texts, add_special_tokens=False)]
    got = [part.tolist() for ids, ends in own.ids(pa.array(texts)) for part in np.split(ids, ends[:-1])]
    assert got == want
    assert own.counts(pa.array([*texts, None])).tolist() == [*map(len, want), 0]


def test_counts_and_packing(spark, docs):
    texts = texts_of(docs)
    path = tokenizer_file("byte_bpe_50k.json")
    library = PieceEncoder(path).library
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {i: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
    rows = packing.pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json"), capacity=64).collect()
    assert {r.doc_id for r in rows} == set(texts)
    places: dict = {}
    for r in rows:
        assert r.start == 64 * r.piece
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64


def test_best_two_fit_takes_two_for_one():
    # Greedy filling takes 6 and 3; two twos fill the gap of four that the 3 leaves open.
    sequence, offset = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]
    assert sorted(offset[[0, 2, 3]].tolist()) == [0, 6, 8]


def test_encoding_equals_library_and_decodes(spark, docs):
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(scraps(200, 5))], "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(more)
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = global_encoding.decode(global_encoding.encode(spark, docs, path, block_bytes=3000), path).collect()
    texts = texts_of(docs)
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == global_encoding._encoding(path).encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]


def reachable(near: np.ndarray) -> list[int]:
    label = list(range(len(near)))
    for _ in label:
        label = [min(label[j] for j in np.flatnonzero(row)) for row in near]
    return label


@pytest.mark.parametrize("block", [20_000, 3])
def test_fingerprint_links_equal_brute_force(spark, block):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(60):
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            value ^= 1 << bit
        values.append(value)
    a = np.array(sorted(set(values)), np.uint64)
    prints = spark.createDataFrame([(int(v),) for v in a.view(np.int64)], "fingerprint long")
    got = {(r.u, r.v) for r in simhash.links(spark, prints, 4, block=block).collect()}
    near = np.bitwise_count(a[:, None] ^ a[None]) <= 4
    place = {int(v): i for i, v in enumerate(a.view(np.int64))}
    linked = np.eye(len(a), dtype=bool)
    for u, v in got:
        linked[place[u], place[v]] = linked[place[v], place[u]] = True
    assert reachable(linked) == reachable(near)


def test_near_duplicates(spark, docs):
    texts = texts_of(docs)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark, docs).collect()}
    assert got[0] == got[180] == got[183] == 0
    assert got[189] == got[192] == 189  # the empty and the null text
    prints = {i: simhash.fingerprint(t, 4) & (2**64 - 1) for i, t in texts.items()}
    assert all((prints[i] ^ prints[j]).bit_count() > 4 or got[i] == got[j] for i in prints for j in prints)
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    v = rng.integers(-9, 9, (300, 6)) / 4
    v[100:200] = v[100]  # ties
    rows = [(i, x) for i, x in enumerate(v.tolist())] + [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6)]
    whole = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = vector_search.top_k(spark, whole, whole.where("vec_id % 50 = 0"), 5, block=64, query_block=4).collect()
    n = np.floor(256 * v).astype(int)
    want = []
    for q in range(0, 300, 50):
        ranked = sorted((-int(n[q] @ n[i]), i) for i in range(300) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(ranked)]
    assert sorted(map(tuple, got)) == want


def test_top_k_scores_only_what_the_bounds_leave():
    scored = []

    class Counted(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs, **options):
            result = getattr(ufunc, method)(*map(np.asarray, inputs), **options)
            scored.append(result.size)
            return result

    vectors = np.random.default_rng(5).integers(-9, 9, (2000, 4)).astype(float)
    vectors[:20] *= 50  # a few stand out
    lists = vector_search.SortedLists(vectors, np.arange(2000))
    lists.vectors = vectors.view(Counted)
    query, vector, score = lists.best(vectors[:10], np.arange(10), 3)
    assert 30 <= sum(scored) <= 4 * 3 * 10
    assert score.tolist() == [vectors[q] @ vectors[v] for q, v in zip(query, vector)]


def test_quality_keeps_prose(spark):
    rng = random.Random(6)
    words = "the river of stone and a quiet market by seven lamps in green fields walks over it".split()
    prose = [" ".join(rng.choice(words) for _ in range(12)).capitalize() + ". " for _ in range(400)]
    good = ["".join(rng.sample(prose, 8)) for _ in range(300)]
    bad = ["".join(rng.sample(prose, 8)).upper().replace(" ", "!! ") for _ in range(40)] + ["".join(rng.sample(prose, 8)).replace(" ", "%%% ") for _ in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *bad, "", None])], "doc_id long, text string")
    model = quality.fit(spark, docs)
    kept = {r.doc_id for r in docs.where(model.column("text") >= quality.ACCEPT).collect()}
    assert len(kept & set(range(300))) >= 297
    assert len(kept - set(range(300))) <= 2
    assert not {380, 381} & kept
    assert quality.fit(spark, docs.limit(0)).probability("anything at all") > 0.99


def test_abusive_prose_is_rejected():
    # Made-up remarks; the scorer judges everything else good.
    model = quality.QualityModel(np.zeros(quality.BUCKETS + 1, np.float32), 0.0, 30.0, np.empty(0))
    prose = "The river walks by the old stone market, and seven lamps light its quiet bridge. "
    assert model.probability(prose + "You pathetic IDIOT, go home.") < quality.ACCEPT
    assert model.probability(prose + "Du Trottel, du bist ein Versager.") < quality.ACCEPT
    assert model.probability(prose + "A clown waved from the boat.") >= quality.ACCEPT
    assert model.probability(60 * prose + "'Idiot!' he cried, and 'fool!' she answered.") >= quality.ACCEPT


def test_label_model_finds_the_unreliable_labeller():
    rng = np.random.default_rng(1)
    truth = rng.random(5000) < 0.7
    votes = np.stack([np.where(rng.random(5000) < right, truth, ~truth) for right in (0.95, 0.9, 0.65)], 1).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    _, right = label_model.posterior(patterns, counts)
    assert right[0] > 0.85 and right[1] > 0.85 and right[2] < 0.75


def test_exact_spans_equal_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def checked(kind: int, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        if kind == 1:
            return all(int(p) <= 255 for p in match.split("."))
        if kind == 2:
            return 16 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return kind == 0 or 8 <= len(digits) <= 15

    rng = random.Random(3)
    parts = [*"a1234567890.@+-() _%é", "4111111111111111", "a@b.co", "1.2.3.4", " "]  # made-up numbers and addresses
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 22)))
        want = [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if checked(k, m[0])]
        assert personal_data.exact_spans(text) == want


def test_personal_data_is_found_and_hidden(spark):
    # Made-up people and numbers.
    rows = [(1, "Mail ann@example.com or call +1 (555) 010-2030."), (2, None), (3, ""), (4, "phone: (555) 010-2030 today"), (5, "nothing here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_spans(spark, docs)
    codes = personal_data.train(found)
    spans = {r.doc_id: r.s for r in found.select("doc_id", personal_data.span_text(personal_data.accepted("found", codes)).alias("s")).collect()}
    assert spans == {1: "email:5:20,phone:29:46", 2: "", 3: "", 4: "phone:7:21", 5: ""}
    clean = {r.doc_id: r.t for r in docs.select("doc_id", personal_data.redacted("text", codes).alias("t")).collect()}
    assert clean == {1: "Mail [EMAIL] or call [PHONE].", 2: None, 3: "", 4: "phone: [PHONE] today", 5: "nothing here"}


def test_revisits(spark):
    def row(i, url, hour, kind, tag, body=None):
        return (i, url, f"2024-05-0{1 + hour // 24} {hour % 24:02}:00:00", kind, {"etag": tag, "date": str(hour), "content-length": str(i)}, body)

    rows = [
        row(1, "http://www.site.example/a/?utm_source=x", 1, "response", '"v1"', "first"),
        row(2, "https://site.example/a#top", 5, "revisit", 'W/"v1"'),
        row(3, "https://site.example/a", 30, "revisit", '"v1"'),
        row(4, "https://site.example/a", 31, "response", '"v2"', "second"),
        row(5, "https://site.example/a", 32, "revisit", '"v1"'),
        row(6, "https://site.example/a", 60, "revisit", '"v2"'),
        row(7, "https://site.example/b", 60, "revisit", '"v2"'),
        row(8, None, 60, "revisit", '"v2"'),
    ]
    schema = "record_id long, url string, at string, kind string, headers map<string,string>, body string"
    captures = spark.createDataFrame(rows, schema).withColumn("fetched_at", F.to_timestamp("at"))
    got = {r.record_id: (r.outcome, r.source, r.body) for r in revisits.resolve(captures).collect()}
    assert got == {
        2: ("resolved", 1, "first"),
        3: ("resolved", 1, "first"),
        5: ("changed", 4, None),
        6: ("resolved", 4, "second"),
        7: ("missing", None, None),
        8: ("missing", None, None),
    }
    headers = revisits.resolve(captures).where("record_id = 3").first().headers
    assert headers == {"etag": '"v1"', "date": "30", "content-length": "1"}


def test_licences(spark):
    rows = [
        ("p/LICENSE", "Released under the MIT License."),
        ("p/src/a.py", "x = 1"),
        ("p/src/b.py", "# Licensed under the Apache License, Version 2.0.\ny = 2"),
        ("p/lib/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        ("p/lib/deep/c.py", None),
        ("q/d.py", ""),
        (None, "z"),
    ]
    templates = spark.createDataFrame(list(licenses.TEMPLATES), "license string, text string")
    got = {r.path: (r.own_license, r.license, r.inherited_from) for r in licenses.scan(spark.createDataFrame(rows, "path string, text string"), templates).collect()}
    assert got == {
        "p/LICENSE": ("MIT", "MIT", None),
        "p/src/a.py": (None, "MIT", "p/"),
        "p/src/b.py": ("Apache-2.0", "Apache-2.0", None),
        "p/lib/COPYING.txt": ("GPL-3.0", "GPL-3.0", None),
        "p/lib/deep/c.py": (None, "GPL-3.0", "p/lib/"),
        "q/d.py": (None, None, None),
        None: (None, None, None),
    }


def test_wrapped_licences_and_headers(spark):
    texts = {license: text for license, text in licenses.TEMPLATES}  # the last of each licence is its full text
    gnu = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version {0} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.

import os
"""
    wanted = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "Apache-2.0", "CC-BY-4.0"]
    # A made-up holder and other line breaks than the template's.
    rows = [(f"{x}/LICENSE", textwrap.fill(texts[x].replace("<copyright holders>", "Ann Example"), 60)) for x in wanted]
    rows += [(f"{x}/src/a.py", "x = 1") for x in wanted] + [(f"header/{v}.py", gnu.format(v)) for v in (2, 3)]
    rows += [("story.txt", "A tale of a river.\n" * 50 + "Released under the MIT License.\n" + "It went on and on.\n" * 50)]
    rows += [("other/LICENSE", "You need a license from Ann Example to read, copy or sell this book.")]
    templates = spark.createDataFrame(list(licenses.TEMPLATES), "license string, text string")
    got = {r.path: r.license for r in licenses.scan(spark.createDataFrame(rows, "path string, text string"), templates).collect()}
    want = {f"{x}/{name}": x for x in wanted for name in ("LICENSE", "src/a.py")}
    assert got == want | {"header/2.py": "GPL-2.0", "header/3.py": "GPL-3.0", "story.txt": "MIT", "other/LICENSE": None}


def test_spot_signatures(spark, docs):
    spots = spot_signatures
    rows = spots.with_next(docs, {"signatures": spots.signatures(F.col("text"))}).collect()
    texts = texts_of(docs)
    ids = sorted(texts)
    assert {r.doc_id: r.next_text for r in rows} == {i: texts[ids[(k + 1) % len(ids)]] for k, i in enumerate(ids)}
    by_id = {r.doc_id: r.signatures for r in rows}
    assert by_id[0] == by_id[180] and by_id[189] == []
    sets = {frozenset(s) for s in by_id.values() if s}
    prints = spark.createDataFrame([(sorted(s),) for s in sets], "signatures array<long>")
    alike = sum(len(a & b) >= 0.5 * len(a | b) for a in sets for b in sets if a is not b) // 2
    assert spots.similar_pairs(prints, 0.5).count() == alike > 0


def test_pipeline_stages(spark):
    import corpus_pipeline

    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == columns and 0 < kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").distinct().count() == docs.count()


def test_pipeline_keeps_one_row_of_each_group(spark):
    import corpus_pipeline

    river, lamp = "the river walks over seven quiet stones", "a green lamp lights the market by night"
    rows = [(1, river), (1, river), (2, river), (None, river), (None, lamp), (None, lamp), (5, "nothing like the others at all, this one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, river), (None, lamp), rows[-1]], key=str)
