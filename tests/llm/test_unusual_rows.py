"""Unusual ids, column names and texts: made-up rows that must not crash an
operator or change on the way through it."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from saldo.llm import global_encoding, licenses, packing, personal_data, quality, simhash, spot_signatures, token_counts, vector_search
from saldo.llm.pretokens import tokenizer_file


def test_packing_keeps_ids_exactly(spark):
    ids = [1152921504606846977, None, -(2**63), 2**63 - 1, None]
    docs = spark.createDataFrame([(i, "a word") for i in ids], "doc_id long, text string")
    got = packing.pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json")).collect()
    assert sorted((r.doc_id for r in got), key=str) == sorted(ids, key=str)
    assert sorted(r.offset for r in got) == [3 * i for i in range(5)]


def test_next_document_of_extreme_ids(spark):
    ids = [-(2**63), -5, 0, 7, 2**63 - 1]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in spot_signatures.with_next(docs, {}).collect()}
    assert got == {i: str(j) for i, j in zip(ids, [*ids[1:], ids[0]])}


def test_licence_scan_with_clashing_columns(spark):
    rows = [("a/LICENSE", "Released under the MIT License.", 5, "d", "x"), ("a/b.py", "x = 1", 6, "e", "y"), (None, None, 7, "f", "z")]
    files = spark.createDataFrame(rows, "path string, text string, id int, directory string, license string")
    templates = spark.createDataFrame(list(licenses.TEMPLATES), "license string, text string")
    got = licenses.scan(files, templates)
    assert got.columns == ["path", "id", "directory", "own_license", "similarity", "license", "inherited_from"]
    assert sorted((r.id, r.directory, r.license) for r in got.collect()) == [(5, "d", "MIT"), (6, "e", "MIT"), (7, "f", None)]


def test_pipeline_keeps_columns_of_any_name(spark):
    import corpus_pipeline

    rows = [(i, f"seven green lamps light market number {i % 2} by night", "x", i, i) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, row long, fingerprint long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} <= set(rows)


def test_many_spans_in_one_text():
    text = " ".join(f"(0{i % 900 + 100}) 555-{i % 9000 + 1000}" for i in range(20_000))
    start = time.perf_counter()
    found = personal_data.spans(text)
    assert len(found) >= 20_000 and time.perf_counter() - start < 20
    taken = sorted((s, e) for _, s, e, _, exact in found if not exact)
    assert all(a[1] <= b[0] for a, b in zip(taken, taken[1:]))


@pytest.mark.parametrize(
    "job",
    [
        lambda s, d: spot_signatures.with_next(d, {"signatures": spot_signatures.signatures(F.col("text"))}),
        lambda s, d: simhash.near_duplicates(s, d),
        lambda s, d: d.withColumn("quality", quality.fit(s, d).column("text")),
        lambda s, d: global_encoding.encode(s, d, tokenizer_file("byte_bpe_multi_50k.tiktoken"), decoded=True),
        lambda s, d: personal_data.find_spans(s, d),
        lambda s, d: packing.pack_documents(s, d, tokenizer_file("word_bpe_49k.json")),
        lambda s, d: token_counts.count_tokens(d, tokenizer_file("byte_bpe_50k.json")),
        lambda s, d: licenses.scan(d.withColumn("path", F.lit("a")), s.createDataFrame(list(licenses.TEMPLATES), "license string, text string")),
        lambda s, d: vector_search.top_k(s, *[d.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1).cast("long")).alias("v"))] * 2, k=5),
    ],
    ids=["signatures", "near-duplicates", "quality", "encoding", "personal data", "packing", "token counts", "licences", "vectors"],
)
def test_empty_table_gives_an_empty_result(spark, job):
    assert job(spark, spark.createDataFrame([], "doc_id long, text string")).collect() == []
