"""Exports that land in a folder: repeated downloads, bad files and restarts.
All files are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import overrides, rule_docs
from saldo.plans import exports, streams
from saldo.sources.rules import overrides_table, rules_for
from saldo.streaming import export_stream as ES
from saldo.streaming import ledger_stream as LS

HEAD = "Data transakcji;Dane kontrahenta;Kwota transakcji (waluta rachunku)\r\n"
ONE = (HEAD + "2024-01-02;kino;-5,00\r\n2024-01-02;kino;-5,00\r\n").encode()
TWO = (HEAD + "2024-01-02;kino;-5,00\r\n").encode()

# path, minute of arrival, content; in order of arrival
FILES = [
    ("landing/nbk/acct_1/b.csv", 1, ONE),
    ("landing/nbk/acct_1/a.csv", 2, ONE),  # a repeat, though its name comes first
    ("landing/nbk/acct_2/b.csv", 2, ONE),  # another account
    ("landing/rvb/acct_3/bad.csv", 3, b"\xff\xfe\xfd"),
    ("landing/nbk/acct_3/empty.csv", 3, b""),
    ("landing/nbk/acct_1/c.csv", 4, TWO),  # equal lines in another file stay
    ("landing/nbk/acct_1/b (1).csv", 5, ONE),
    ("landing/nbk/none.csv", 6, TWO),  # no account number
]


@pytest.mark.parametrize("at_a_time", [1, 3, len(FILES)])
def test_repeats_count_once_however_files_arrive(spark, tmp_path, at_a_time):
    rules = rules_for(rule_docs(spark, {"standard": '{"Fun": ["kino"]}'}), "standard")
    over = overrides_table(overrides(spark, [(1, "zzz", "Z")]))
    rows = [(path, dt.datetime(2024, 2, 1, 0, minute), content) for path, minute, content in FILES]
    for start in range(0, len(rows), at_a_time):
        table = spark.createDataFrame(rows[start:start + at_a_time], "path string, modified timestamp, content binary")
        table.write.parquet(f"{tmp_path}/in/{start}")
        for _ in range(2):  # the second run finds nothing new
            stream = LS.statement_stream(spark, f"{tmp_path}/in/*", table.schema)
            ES.start_export_ingest(stream, rules, over, f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
    got = [(r.path.split("landing/")[1], r.line_no, r.account_id, r.category) for r in ES.landed_ledger(spark, f"{tmp_path}/out").collect()]
    assert sorted(got, key=str) == sorted([
        ("nbk/acct_1/b.csv", 2, 1, "Fun"), ("nbk/acct_1/b.csv", 3, 1, "Fun"), ("nbk/acct_2/b.csv", 2, 2, "Fun"),
        ("nbk/acct_2/b.csv", 3, 2, "Fun"), ("nbk/acct_1/c.csv", 2, 1, "Fun"), ("nbk/none.csv", 2, None, "Fun"),
    ], key=str)
    files = {r.path: r for r in ES.landed_files(spark, f"{tmp_path}/out").collect()}
    assert len(files) == len(FILES)
    assert {p: r.repeat_of for p, r in files.items() if r.repeat_of} == {FILES[1][0]: FILES[0][0], FILES[6][0]: FILES[0][0]}
    assert [p for p, r in files.items() if r.encoding is None] == [FILES[3][0]]


def test_stream_equals_batch_without_repeats(spark, sf001):
    files = spark.read.parquet(f"{sf001}/export_files.parquet").select("path", "modified", "content").toPandas()
    files = files.sort_values(["modified", "path"])
    files["account"] = files.path.str.extract("acct_([0-9]+)")
    kept = files.drop_duplicates(["account", "content"]).path.tolist()
    assert len(kept) < len(files)
    want = exports.build_ledger_from_exports(spark, sf001).where(F.col("path").isin(kept))
    got = streams.stream_landing_folder(spark, sf001)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
