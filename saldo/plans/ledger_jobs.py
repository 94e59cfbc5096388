"""Ledger jobs: build and store the ledger, typing views, rules and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.parsing import flow_type, parse_amount, parse_date
from saldo.functions.text import normalize_description as desc_norm_of
from saldo.functions.text import with_merchant
from saldo.operators import recurring as RC
from saldo.operators import reports as R
from saldo.operators.categories import UNCATEGORIZED
from saldo.operators.categories import categorize as label_lines
from saldo.operators.ledger import LEDGER_COLUMNS, LEDGER_SCHEMA, LINE_KEY, distinct_lines, typed_lines
from saldo.operators.rule_usage import rule_usage as usage_of_rules
from saldo.plans import common as C
from saldo.plans.common import ledger_plan
from saldo.session import new_output_dir, read_table
from saldo.sources import rules as RS

DASHBOARD_YEAR = 2024


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Store a ledger as Parquet partitioned by year, rows sorted by account and
    date within each task's files, so that year filters prune files and account
    or date predicates skip row groups.  No extra shuffle: every task writes its
    own rows (a repartition by year would funnel each year through one task).
    Every merge writes the whole ledger, mostly text, so it is packed tightly."""
    (
        ledger.sortWithinPartitions("year", "account_id", "date")
        .write.mode("error")
        .option("compression", "zstd")
        .partitionBy("year")
        .parquet(path)
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored ledger back in the ledger's column order.  Its types are
    fixed, so a ledger without rows or without dated rows reads like any other."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_COLUMNS)


def build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the categorised ledger from all staged statement lines, write it as a
    table below the shared folder and return the stored table."""
    path = new_output_dir(spark, "ledger")
    write_ledger(ledger_plan(spark, data_dir, whole_lines=True), path)
    return read_ledger(spark, path)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text of the statement lines with its parsed date."""
    lines = read_table(spark, data_dir, "statement_lines")
    raw = lines.select(F.col("data_transakcji").alias("raw")).unionByName(
        lines.select(F.col("data_ksiegowania").alias("raw"))
    )
    return raw.where(F.col("raw").isNotNull()).distinct().select("raw", parse_date(F.col("raw")).alias("value"))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw amount or balance text with its decimal value and flow type."""
    lines = read_table(spark, data_dir, "statement_lines")
    raw = lines.select(F.col("kwota_transakcji").alias("raw")).unionByName(
        lines.select(F.col("saldo_po_transakcji").alias("raw"))
    )
    value = parse_amount(F.col("raw"))
    return (
        raw.where(F.col("raw").isNotNull())
        .distinct()
        .select("raw", value.alias("value"))
        .withColumn("type", flow_type(F.col("value")))
    )


def _descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = distinct_lines(read_table(spark, data_dir, "statement_lines"))
    return typed_lines(lines).select("description").distinct()


def extract_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant name of every distinct ledger description."""
    return with_merchant(_descriptions(spark, data_dir))


def normalize_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring-payment grouping key of every distinct ledger description."""
    return _descriptions(spark, data_dir).select("description", desc_norm_of(F.col("description")).alias("desc_norm"))


def rules_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rule documents expanded to (rule_set, priority, category, keyword_pos, keyword)."""
    return RS.rules_table(read_table(spark, data_dir, "rule_documents"))


def overrides_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual overrides with both fields present, by priority."""
    return RS.overrides_table(read_table(spark, data_dir, "manual_overrides"))


def categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule category (standard rules, before overrides) of every ledger line."""
    return ledger_plan(spark, data_dir, keep_rule_category=True).select(
        "file_name", "line_no", "account_id", "description", "category_rules"
    )


def apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule category and final category (after manual overrides) of every ledger line."""
    return ledger_plan(spark, data_dir, keep_rule_category=True).select(
        "file_name", "line_no", "category_rules", "category"
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each account's lines that each rule set categorises (before overrides).

    Every rule set adds a column to the lines, which are then stacked and counted
    in a single aggregate.
    """
    docs = read_table(spark, data_dir, "rule_documents")
    names = sorted(r.rule_set for r in docs.select("rule_set").distinct().collect())
    typed = typed_lines(read_table(spark, data_dir, "statement_lines"))
    lines = distinct_lines(typed.select(*LINE_KEY, "account_id", F.lower("description").alias("_folded")))
    hits = []
    for i, name in enumerate(names):
        lines = label_lines(lines, RS.rules_for(docs, name), text_col="_folded", out_col=f"_set{i}", folded=True)
        hits.append(F.struct(F.lit(name).alias("rule_set"), (F.col(f"_set{i}") != UNCATEGORIZED).alias("hit")))
    stacked = lines.select("account_id", F.explode(F.array(*hits)).alias("r"))
    return (
        stacked.groupBy(F.col("r.rule_set").alias("rule_set"), "account_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("r.hit"), 1)).alias("categorised"))
        .withColumn("share", F.col("categorised") / F.col("lines"))
    )


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each keyword of every rule set matches, decides and is needed for."""
    rules = RS.rules_table(read_table(spark, data_dir, "rule_documents"))
    return usage_of_rules(typed_lines(read_table(spark, data_dir, "statement_lines")), rules)


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-year dashboard per account: totals, line counts, uncategorised lines,
    largest expense and number of recurring series found in that year alone."""
    year_rows = R.filter_period(ledger_plan(spark, data_dir), DASHBOARD_YEAR, None)
    amt = F.col("amount")
    summary = year_rows.groupBy("account_id").agg(
        F.coalesce(F.sum(F.when(F.col("type") == "income", amt)), F.lit(0)).cast("decimal(28,2)").alias("income"),
        F.coalesce(F.sum(F.when(F.col("type") == "expense", amt)), F.lit(0)).cast("decimal(28,2)").alias("expense"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("category") == UNCATEGORIZED, 1)).alias("uncategorized"),
        F.min(F.when(amt < 0, amt)).alias("largest_expense"),
    )
    found = RC.find_recurring(year_rows)
    series = found.groupBy("account_id").agg(F.count(F.lit(1)).alias("recurring_series"))
    return summary.join(series, "account_id", "left").select(
        "account_id",
        "income",
        "expense",
        (F.col("income") + F.col("expense")).cast("decimal(28,2)").alias("net"),
        "lines",
        "uncategorized",
        "largest_expense",
        F.coalesce("recurring_series", F.lit(0)).cast("bigint").alias("recurring_series"),
    )


# DuckDB statements of the jobs above, over the raw tables (tests).
BUILD_LEDGER_SQL = C.BUILD_LEDGER_SQL

PARSE_DATES_SQL = f"""
SELECT raw, {C.sql_date('raw')} AS value FROM (
  SELECT data_transakcji AS raw FROM statement_lines UNION SELECT data_ksiegowania FROM statement_lines
) WHERE raw IS NOT NULL"""

PARSE_AMOUNTS_SQL = f"""
SELECT raw, value, CASE WHEN value > 0 THEN 'income' ELSE 'expense' END AS type FROM (
  SELECT raw, {C.sql_amount('raw')} AS value FROM (
    SELECT kwota_transakcji AS raw FROM statement_lines UNION SELECT saldo_po_transakcji FROM statement_lines
  ) WHERE raw IS NOT NULL)"""

EXTRACT_MERCHANT_SQL = C.LEDGER_SQL + f"""
SELECT DISTINCT description, {C.sql_merchant('description')} AS merchant FROM ledger"""

NORMALIZE_DESCRIPTION_SQL = C.LEDGER_SQL + f"""
SELECT DISTINCT description, {C.sql_desc_norm('description')} AS desc_norm FROM ledger"""

RULES_TABLE_SQL = f"WITH {C.RULES_SQL} SELECT rule_set, priority, category, keyword_pos, keyword FROM rules"

OVERRIDES_TABLE_SQL = """
SELECT line_no AS priority, substring, category FROM manual_overrides
WHERE substring IS NOT NULL AND category IS NOT NULL"""

CATEGORIZE_SQL = C.LEDGER_SQL + """
SELECT file_name, line_no, account_id, description, category_rules FROM ledger"""

APPLY_OVERRIDES_SQL = C.LEDGER_SQL + """
SELECT file_name, line_no, category_rules, category FROM ledger"""

RULE_COVERAGE_SQL = C.LEDGER_SQL + """,
sets AS (SELECT DISTINCT rule_set FROM rule_documents),
hits AS (
  SELECT s.rule_set, t.file_name, t.line_no, bool_or(r.keyword IS NOT NULL) AS hit
  FROM typed t CROSS JOIN sets s
  LEFT JOIN rules r ON r.rule_set = s.rule_set AND r.keyword <> ''
       AND contains(lower(t.description), lower(r.keyword))
  GROUP BY ALL
)
SELECT h.rule_set, t.account_id, count(*) AS lines, count(*) FILTER (WHERE h.hit) AS categorised,
       count(*) FILTER (WHERE h.hit) / count(*) AS share
FROM hits h JOIN typed t USING (file_name, line_no) GROUP BY ALL"""

RULE_USAGE_SQL = C.LEDGER_SQL + """,
found AS (
  SELECT t.file_name, t.line_no, r.*
  FROM typed t JOIN rules r ON r.keyword <> '' AND contains(lower(t.description), lower(r.keyword))
),
tops AS (SELECT file_name, line_no, rule_set, max(priority) AS top FROM found GROUP BY ALL),
decided AS (
  SELECT file_name, line_no, rule_set, top, count(*) FILTER (WHERE priority = top) AS winners,
         coalesce(max_by(category, priority) FILTER (WHERE priority < top), 'Uncategorized') AS fallback
  FROM found JOIN tops USING (file_name, line_no, rule_set) GROUP BY ALL
),
used AS (
  SELECT rule_set, priority, keyword_pos, count(*) AS matched, count(*) FILTER (WHERE priority = top) AS won,
         count(*) FILTER (WHERE priority = top AND winners = 1 AND fallback <> category) AS needed
  FROM found JOIN decided USING (file_name, line_no, rule_set) GROUP BY ALL
)
SELECT rule_set, priority, keyword_pos, category, keyword, coalesce(matched, 0) AS matched,
       coalesce(won, 0) AS won, coalesce(needed, 0) AS needed
FROM rules LEFT JOIN used USING (rule_set, priority, keyword_pos)"""

DASHBOARD_SUMMARY_SQL = C.LEDGER_SQL + f""",
y AS (SELECT * FROM ledger WHERE year = 2024),
e AS (SELECT *, {C.sql_desc_norm('description')} AS desc_norm FROM y WHERE amount < 0),
dated AS (
  SELECT file_name, line_no,
         date - lag(date) OVER (PARTITION BY account_id, desc_norm ORDER BY date, file_name, ord_pos) AS gap
  FROM e WHERE date IS NOT NULL
),
intervals AS (SELECT e.*, CAST(d.gap AS INTEGER) AS gap_days FROM e LEFT JOIN dated d USING (file_name, line_no)),
series AS (
  SELECT account_id, desc_norm FROM intervals GROUP BY ALL
  HAVING count(*) >= 3 AND count(gap_days) >= 1 AND avg(gap_days) BETWEEN 26 AND 34
),
rec AS (SELECT account_id, count(*) AS n FROM series GROUP BY account_id)
SELECT y.account_id,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'income'), 0) AS DECIMAL(28,2)) AS income,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(28,2)) AS expense,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net,
       count(*) AS lines, count(*) FILTER (WHERE category = 'Uncategorized') AS uncategorized,
       min(amount) FILTER (WHERE amount < 0) AS largest_expense,
       coalesce(any_value(rec.n), 0) AS recurring_series
FROM y LEFT JOIN rec USING (account_id) GROUP BY y.account_id"""
