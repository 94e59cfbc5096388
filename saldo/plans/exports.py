"""Jobs over a landing folder of raw bank CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.operators.ledger import ledger_of_exports
from saldo.plans.common import STANDARD_RULES
from saldo.plans.maintenance import report_tables
from saldo.session import cut_lineage, new_output_dir, read_table
from saldo.sources import exports as X
from saldo.sources.rules import overrides_table, read_overrides_file, read_rules_file, rules_for, rules_table


def _table_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Lines and encodings of the export table.  Files are decoded once: the lines
    are stored, and both the report and the rows read them."""
    files = read_table(spark, data_dir, "export_files").select("path", "content")
    return cut_lineage(X.file_lines(files), spark, "export_lines"), X.decode_files(files).select("path", "encoding")


def _reported(spark: SparkSession, lines: DataFrame, encodings: DataFrame) -> DataFrame:
    X.layout_report(encodings, lines).write.parquet(new_output_dir(spark, "export_file_report"))
    return lines


def ingest_bank_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every data line of every export; the per-file encoding,
    delimiter and header mapping (and any decoding failure) are written to a
    report table below the shared folder."""
    return X.typed_rows(_reported(spark, *_table_lines(spark, data_dir)))


def ingest_locale_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk read of the cp1250 semicolon exports of one bank, upload-path style."""
    return X.locale_rows(read_table(spark, data_dir, "export_files"))


def land_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exports as one table of text columns, whatever columns they bring,
    and return it in long form: a row for every data line and column."""
    table, columns = X.raw_table(_table_lines(spark, data_dir)[0])
    path = new_output_dir(spark, "raw_exports")
    table.write.parquet(path)
    cells = [F.struct(F.lit(h).alias("header"), F.lit(n).alias("occurrence"), F.col(f"`{c}`").alias("value")) for c, (h, n) in columns.items()]
    if not cells:
        return spark.createDataFrame([], "path string, line_no int, header string, occurrence int, value string")
    return spark.read.schema(table.schema).parquet(path).select("path", "line_no", F.explode(F.array(*cells)).alias("c")).select("path", "line_no", "c.*")


def map_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which header position of each export feeds which ledger column."""
    files = read_table(spark, data_dir, "export_files")
    return X.header_map(X.file_lines(files))


def _store_ledger(spark: SparkSession, lines: DataFrame, encodings: DataFrame, rules: DataFrame, overrides: DataFrame) -> DataFrame:
    """Write the report of the files and their categorised ledger; return the ledger."""
    ledger = ledger_of_exports(X.typed_rows(_reported(spark, lines, encodings)), rules, overrides)
    path = new_output_dir(spark, "export_ledger")
    ledger.write.parquet(path)
    return spark.read.schema(ledger.schema).parquet(path)


def build_ledger_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports to the categorised ledger (standard rules, then overrides), written
    as a table, with a report of files that fail to decode."""
    rules = rules_for(read_table(spark, data_dir, "rule_documents"), STANDARD_RULES)
    overrides = overrides_table(read_table(spark, data_dir, "manual_overrides"))
    return _store_ledger(spark, *_table_lines(spark, data_dir), rules, overrides)


def ledger_from_files(spark: SparkSession, export_dir: str, rules_file: str, overrides_file: str) -> DataFrame:
    """The same ledger from a folder of CSV exports, a JSON rules file and a CSV file
    of overrides (``substring,category``; later lines win).

    ``path`` is relative to the folder.  Without a readable overrides file with
    both columns the ledger has no overrides; a missing rules file is an error.
    """
    return _store_ledger(spark, *X.folder_lines(spark, export_dir), rules_table(read_rules_file(spark, rules_file)), overrides_table(read_overrides_file(spark, overrides_file)))


def file_reports(spark: SparkSession, export_dir: str, rules_file: str, overrides_file: str, top: int = 10) -> dict[str, DataFrame]:
    """The four reports of a folder of exports, by name: monthly summary, category
    breakdown, the ``top`` largest expenses and recurring payments."""
    ledger = ledger_from_files(spark, export_dir, rules_file, overrides_file)
    return report_tables(ledger.withColumn("file_name", F.regexp_replace("path", "^landing/", "")), top)


def reports_from_files(
    spark: SparkSession, export_dir: str, rules_file: str, overrides_file: str, out_dir: str, top: int = 10
) -> DataFrame:
    """Write the four reports of a folder of exports as tables below ``out_dir``,
    which must not hold them yet, and return them in one long table, read back."""
    for name, table in file_reports(spark, export_dir, rules_file, overrides_file, top).items():
        table.write.parquet(f"{out_dir}/{name}")
    return read_reports(spark, out_dir)


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Written reports as (report, account_id, month, item, description, amount)."""
    none, item = F.lit(None), F.col
    summary = F.explode(F.array(*[F.struct(F.lit(m).alias("item"), F.col(m).alias("amount")) for m in ("income", "expense", "net")]))
    monthly = spark.read.parquet(f"{out_dir}/monthly_income_expense").select("account_id", "month", summary.alias("s"))
    parts = {
        "monthly_income_expense": (monthly, item("month"), item("s.item"), none, item("s.amount")),
        "monthly_category_breakdown": (None, item("month"), item("category"), none, item("amount")),
        "top_expenses": (None, none, item("rank"), item("description"), item("amount")),
        "find_recurring": (None, none, item("desc_norm"), item("example_description"), item("avg_amount")),
    }
    found = None
    for name, (table, month, what, description, amount) in parts.items():
        part = (table if table is not None else spark.read.parquet(f"{out_dir}/{name}")).select(
            F.lit(name).alias("report"), "account_id", month.cast("date").alias("month"), what.cast("string").alias("item"),
            description.cast("string").alias("description"), amount.cast("double").alias("amount"),
        )
        found = part if found is None else found.unionByName(part)
    return found
