"""Export files with quoted line breaks, long fields and full paths, stored
ledgers without rows, and text that a CSV round trip must keep."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from saldo.operators.frames import drop_empty_columns
from saldo.operators.ledger import LEDGER_SCHEMA
from saldo.plans.ledger_jobs import read_ledger, write_ledger
from saldo.plans.maintenance import read_ledger_csv, write_ledger_csv
from saldo.session import cut_lineage, drop_intermediates, new_output_dir
from saldo.sources import exports

HEADER = "Data transakcji;Data księgowania;Dane kontrahenta;Tytuł;Szczegóły;Kwota transakcji (waluta rachunku);Saldo po transakcji;Waluta"
#: A made-up export: a quoted line break, doubled quotes, a stray quote and a very long field.
EXPORT = "\r\n".join(
    [
        HEADER,
        '2024-03-01;;"Sklep; \r\ndruga linia ""A""";zakupy;;-12,50;100,00;PLN',
        "",
        '2024-03-02;;Kiosk "Róg;gazeta;"' + "x" * 100_000 + '";-3,00;97,00;PLN',
    ]
)


def test_records_equal_a_csv_reader_over_the_whole_file(spark):
    text = spark.createDataFrame([(EXPORT,)], "t string")
    lines = text.select(F.posexplode(exports.split_records(F.col("t"), F.lit(";"))).alias("pos", "line")).where("line <> ''")
    got = lines.select("pos", exports.split_fields(F.col("line"), F.lit(";")).alias("f")).orderBy("pos").collect()
    assert [r.f for r in got] == [r for r in csv.reader(io.StringIO(EXPORT, newline=""), delimiter=";") if r]
    assert [r.pos + 1 for r in got] == [1, 2, 5]


def test_all_readers_keep_quoted_line_breaks_under_a_full_path(spark):
    path = "file:/data/landing/nbk/acct_7/2024-03.csv"
    files = spark.createDataFrame([(path, bytearray(EXPORT.encode("cp1250")))], "path string, content binary")
    rows = exports.export_rows(files).orderBy("line_no").collect()
    assert [(r.line_no, str(r.amount), r.account_id) for r in rows] == [(2, "-12.50", 7), (5, "-3.00", 7)]
    assert "druga linia" in rows[0].description and len(rows[1].description) > 100_000
    assert [str(r.amount) for r in exports.locale_rows(files).orderBy("line_no").collect()] == ["-12.50", "-3.00"]
    assert exports.header_map(exports.file_lines(files)).where("standard is not null").count() >= 6


def test_only_placeholder_columns_are_dropped(spark):
    df = spark.createDataFrame([(1, 2, 3, None)], "_code int, _c3 int, `Unnamed: 4` int, empty int")
    assert drop_empty_columns(df).columns == ["_code"]


def test_empty_ledger_is_stored_and_read(spark):
    path = new_output_dir(spark, "empty_ledger_test")
    write_ledger(spark.createDataFrame([], LEDGER_SCHEMA), path)
    assert read_ledger(spark, path).schema == spark.createDataFrame([], LEDGER_SCHEMA).schema
    assert read_ledger(spark, path).count() == 0


def test_stored_ledger_is_packed_tightly(spark):
    path = new_output_dir(spark, "packed_ledger_test")
    write_ledger(spark.createDataFrame([(7, "made_up.csv", 1, "Sklep")], "account_id long, file_name string, line_no int, description string").withColumns({"date": F.lit("2024-03-01").cast("date"), "year": F.lit(2024)}), path)
    assert all(".zstd." in f for f in spark.read.parquet(path).inputFiles())


def test_ledger_csv_keeps_empty_text(spark):
    ledger = spark.createDataFrame([(1, "f", 2, "", None), (1, "f", 3, 'a "b"', "x")], "account_id long, file_name string, line_no int, description string, merchant string")
    missing = [f for f in spark.createDataFrame([], LEDGER_SCHEMA).schema if f.name not in ledger.columns]
    ledger = ledger.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})
    path = new_output_dir(spark, "csv_test")
    write_ledger_csv(ledger, path)
    got = {r.line_no: (r.description, r.merchant) for r in read_ledger_csv(spark, path).collect()}
    assert got == {"2": ("", None), "3": ('a "b"', "x")}


def test_intermediates_can_be_dropped(spark):
    drop_intermediates(spark)
    stored = cut_lineage(spark.range(3).toDF("n"), spark, "drop_test")
    assert stored.count() == 3
    assert drop_intermediates(spark) == 1 and drop_intermediates(spark) == 0
