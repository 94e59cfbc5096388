"""Table maintenance jobs: de-duplication, validation, CSV export, report
writing, override edits, relabelling and merging new loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.operators import maintenance as M
from saldo.operators import recurring as RC
from saldo.operators import reports as R
from saldo.operators.categories import apply_overrides
from saldo.operators.ledger import LEDGER_COLUMNS
from saldo.plans import common as C
from saldo.plans.common import MERGE_CUTOFF, ledger_plan
from saldo.plans.ledger_jobs import read_ledger, write_ledger
from saldo.session import cut_lineage, new_output_dir, read_table
from saldo.sources.rules import overrides_table

EXPORT_YEAR = 2024

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def dedupe_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement lines without repeated deliveries or re-downloaded copies."""
    return M.dedupe_statement_lines(read_table(spark, data_dir, "statement_lines"))


def validate_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file counts of unparseable fields; quarantined lines (bad date or
    amount) are written with their reasons to a table of their own.  The lines
    themselves stay in the ledger with NULL fields."""
    lines = read_table(spark, data_dir, "statement_lines")
    M.quarantined_lines(lines).write.parquet(new_output_dir(spark, "quarantine"))
    return M.validate_lines(lines)


def _csv_ready(ledger: DataFrame) -> DataFrame:
    cols = []
    for c in LEDGER_COLUMNS:
        if c == "month":
            cols.append(F.date_format("month", "yyyy-MM").alias("month"))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return ledger.select(*cols)


def write_ledger_csv(ledger: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header line; fields holding the delimiter, quotes or line
    breaks are quoted (quotes doubled); text is written unchanged."""
    _csv_ready(ledger).write.options(**CSV_OPTIONS).csv(path)


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ledger CSV files back as text columns (empty field NULL, quoted empty string kept)."""
    schema = ", ".join(f"`{c}` string" for c in LEDGER_COLUMNS)
    mark = "\x01"  # the reader would give quoted empty strings as NULL
    read = spark.read.options(**CSV_OPTIONS).options(multiLine="true", emptyValue=mark).schema(schema).csv(path)
    return read.select(*[F.when(F.col(c) == mark, "").otherwise(F.col(c)).alias(c) for c in LEDGER_COLUMNS])


def export_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 2024 ledger as CSV files for download and return them read back."""
    path = new_output_dir(spark, "ledger_csv")
    write_ledger_csv(R.filter_period(ledger_plan(spark, data_dir), EXPORT_YEAR), path)
    return read_ledger_csv(spark, path)


def report_tables(ledger: DataFrame, top: int = 10) -> dict[str, DataFrame]:
    """The four reports of a ledger: monthly summary, category breakdown, top
    expenses and recurring payments."""
    return {
        "monthly_income_expense": R.monthly_income_expense(ledger),
        "monthly_category_breakdown": R.monthly_category_breakdown(ledger),
        "top_expenses": RC.top_expenses(ledger, top).select(
            "account_id", F.col("rank").cast("int").alias("rank"), "file_name", "line_no", "date",
            "description", "amount", "category",
        ),
        "find_recurring": RC.find_recurring(ledger),
    }


def write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger once, write the monthly summary, category breakdown, top
    expenses and recurring payments, and return the row count of each table."""
    ledger = cut_lineage(ledger_plan(spark, data_dir, whole_lines=True), spark, "ledger")
    out = new_output_dir(spark, "reports")
    counts = []
    for name, df in report_tables(ledger).items():
        df.write.parquet(f"{out}/{name}")
        counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


def _merged_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = M.merge_overrides(
        overrides_table(read_table(spark, data_dir, "manual_overrides")),
        read_table(spark, data_dir, "override_edits"),
    )
    path = new_output_dir(spark, "overrides")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def upsert_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the saved category edits into the overrides and store the result as a
    new table; the previous overrides are left as they are."""
    return _merged_overrides(spark, data_dir)


def relabel_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge edits into the overrides, recategorise the ledger with them, store the
    relabelled ledger and report every line whose category changes."""
    merged = _merged_overrides(spark, data_dir)
    ledger = ledger_plan(spark, data_dir, keep_rule_category=True, whole_lines=True)
    relabelled = apply_overrides(
        ledger.withColumnRenamed("category", "old_category"), merged, out_col="category"
    )
    stored = cut_lineage(relabelled, spark, "relabelled_ledger")
    return stored.where(~F.col("old_category").eqNullSafe(F.col("category"))).select(
        "file_name", "line_no", "account_id", "description", "old_category", F.col("category").alias("new_category")
    )


def ledger_merge_new_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lines loaded from the cut-off on into the ledger built from earlier
    loads; the merge is applied twice to show that a repeated run changes nothing."""
    base_path = new_output_dir(spark, "ledger_base")
    write_ledger(ledger_plan(spark, data_dir, loads=lambda loaded: loaded < MERGE_CUTOFF, whole_lines=True), base_path)
    incoming = ledger_plan(spark, data_dir, loads=lambda loaded: loaded >= MERGE_CUTOFF, whole_lines=True)
    # A merge reads the new lines twice, for their keys and for their rows.
    incoming = cut_lineage(incoming, spark, "ledger_incoming", "zstd")
    current = read_ledger(spark, base_path)
    for step in ("merge", "merge_again"):
        path = new_output_dir(spark, f"ledger_{step}")
        write_ledger(M.merge_ledger(current, incoming), path)
        current = read_ledger(spark, path)
    return current


# DuckDB statements of the jobs above, over the raw tables (tests).
DEDUPE_STATEMENT_LINES_SQL = """
SELECT file_name, line_no, account_id, loaded_at, data_transakcji, data_ksiegowania, dane_kontrahenta,
       tytul, szczegoly, kwota_transakcji, saldo_po_transakcji, waluta
FROM statement_lines
QUALIFY row_number() OVER (
  PARTITION BY account_id, line_no, data_transakcji, data_ksiegowania, dane_kontrahenta, tytul, szczegoly,
               kwota_transakcji, saldo_po_transakcji, waluta
  ORDER BY loaded_at, file_name) = 1"""

VALIDATE_STATEMENT_LINES_SQL = f"""
WITH l AS (
  SELECT * FROM statement_lines QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at) = 1
), c AS (
  SELECT file_name, account_id,
         {C.sql_date('data_transakcji')} IS NULL AS bad_date,
         {C.sql_amount('kwota_transakcji')} IS NULL AS bad_amount,
         (saldo_po_transakcji IS NOT NULL AND {C.sql_strip('saldo_po_transakcji')} <> ''
          AND {C.sql_amount('saldo_po_transakcji')} IS NULL) AS bad_balance
  FROM l
)
SELECT file_name, any_value(account_id) AS account_id, count(*) AS lines,
       count(*) FILTER (WHERE bad_date) AS bad_date, count(*) FILTER (WHERE bad_amount) AS bad_amount,
       count(*) FILTER (WHERE bad_balance) AS bad_balance,
       count(*) FILTER (WHERE bad_date OR bad_amount) AS quarantined
FROM c GROUP BY file_name"""

_MERGED_OVERRIDES_SQL = """
WITH base AS (
  SELECT line_no AS priority, substring, category FROM manual_overrides
  WHERE substring IS NOT NULL AND category IS NOT NULL
),
last_edit AS (
  SELECT substring, category, min(struct_pack(edited_at, edit_id)) OVER (PARTITION BY substring) AS first_edit
  FROM override_edits
  QUALIFY row_number() OVER (PARTITION BY substring ORDER BY edited_at DESC, edit_id DESC) = 1
),
updated AS (
  SELECT b.priority, b.substring, coalesce(l.category, b.category) AS category
  FROM base b LEFT JOIN last_edit l USING (substring)
),
added AS (
  SELECT (SELECT coalesce(max(priority), 0) FROM base) + row_number() OVER (ORDER BY l.first_edit) AS priority,
         l.substring, l.category
  FROM last_edit l WHERE l.substring NOT IN (SELECT substring FROM base)
),
merged AS (SELECT * FROM updated UNION ALL SELECT * FROM added)"""

UPSERT_OVERRIDES_SQL = _MERGED_OVERRIDES_SQL + "\nSELECT priority, substring, category FROM merged"

RELABEL_AFTER_EDITS_SQL = C.LEDGER_SQL + ",\n" + _MERGED_OVERRIDES_SQL.replace("WITH base AS", "base AS", 1) + f""",
usable AS (SELECT priority, {C.sql_strip('substring')} AS substring, {C.sql_strip('category')} AS category FROM merged),
new_hits AS (
  SELECT l.file_name, l.line_no, max_by(u.category, u.priority) AS category
  FROM ledger l JOIN usable u
    ON u.substring <> '' AND u.category <> '' AND contains(lower(l.description), lower(u.substring))
  GROUP BY l.file_name, l.line_no
)
SELECT l.file_name, l.line_no, l.account_id, l.description, l.category AS old_category,
       coalesce(n.category, l.category_rules) AS new_category
FROM ledger l LEFT JOIN new_hits n USING (file_name, line_no)
WHERE l.category IS DISTINCT FROM coalesce(n.category, l.category_rules)"""

EXPORT_LEDGER_CSV_SQL = C.LEDGER_SQL + """
SELECT CAST(account_id AS VARCHAR) AS account_id, file_name, CAST(line_no AS VARCHAR) AS line_no,
       strftime(date, '%Y-%m-%d') AS date, strftime(posting_date, '%Y-%m-%d') AS posting_date,
       description, merchant, CAST(amount AS VARCHAR) AS amount, CAST(balance AS VARCHAR) AS balance,
       currency, type, CAST(year AS VARCHAR) AS year, strftime(month, '%Y-%m') AS month, category
FROM ledger WHERE year = 2024"""
