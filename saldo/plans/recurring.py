"""Recurring-payment, top-expense and listing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.operators import recurring as RC
from saldo.plans.common import LEDGER_SQL, ledger_plan, sql_desc_norm
from saldo.session import cut_lineage

SERIES_COLUMNS = [
    "desc_norm", "example_description", "category", "n_payments", "avg_amount", "std_amount",
    "mean_interval_days", "std_interval_days", "first_date", "last_date",
]


INTERVAL_INPUT = ["account_id", "file_name", "line_no", "date", "description", "amount", "category", "desc_norm", "ord"]


def _expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.expense_lines(ledger_plan(spark, data_dir)).select(*INTERVAL_INPUT)


def payment_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the previous payment with the same description key, for every spending line."""
    # The gap computation reads the lines twice, so they are stored.
    expenses = cut_lineage(_expenses(spark, data_dir), spark, "expense_lines")
    return RC.payment_gaps(expenses).select(
        "file_name", "line_no", "account_id", "desc_norm", "date", "gap_days"
    )


def find_recurring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring payments per account: descriptions paid at least three times about monthly."""
    return RC.recurring_groups(_expenses(spark, data_dir))


def find_recurring_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring-payment detection over all accounts pooled, grouped by description key alone."""
    return RC.recurring_groups(_expenses(spark, data_dir), keys=(), count_accounts=True)


def recurring_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The individual payments behind each detected recurring series."""
    expenses = cut_lineage(_expenses(spark, data_dir), spark, "expense_lines")
    return RC.recurring_details(expenses, RC.recurring_groups(expenses)).select(
        "account_id", "desc_norm", "file_name", "line_no", "date", "description", "amount", "category"
    )


def top_recurring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent, most recent recurring series of each account, ranked."""
    return RC.top_recurring(RC.recurring_groups(_expenses(spark, data_dir))).select(
        "account_id", *SERIES_COLUMNS, F.col("rank").cast("int").alias("rank")
    )


def recurring_commitment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: number of recurring series and their combined typical amount."""
    return RC.recurring_commitment(RC.recurring_groups(_expenses(spark, data_dir)))


def upcoming_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next due date and amount of every recurring payment, and whether it has stopped."""
    ledger = ledger_plan(spark, data_dir).select("account_id", "file_name", "line_no", "date", "description", "amount", "category")
    return RC.upcoming_payments(cut_lineage(ledger, spark, "payment_lines"))


def top_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest single expenses of each account, ranked."""
    return RC.top_expenses(ledger_plan(spark, data_dir, whole_lines=True), 10).select(
        "account_id", F.col("rank").cast("int").alias("rank"), "file_name", "line_no", "date",
        "description", "amount", "category",
    )


def top_expenses_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest single expenses over all accounts, ranked."""
    return RC.top_expenses(ledger_plan(spark, data_dir, whole_lines=True), 10, keys=()).select(
        F.col("rank").cast("int").alias("rank"), "account_id", "file_name", "line_no", "date",
        "description", "amount", "category",
    )


def ledger_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    # The listing reads its four columns twice (day offsets, rows); store them once.
    """Ascending and descending date positions of every ledger line within its account."""
    rows = ledger_plan(spark, data_dir).select("account_id", "file_name", "line_no", "date")
    return RC.ledger_listing(cut_lineage(rows, spark, "listing_rows"))


def approx_distinct_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct spending description keys per account and month."""
    return RC.approx_distinct_descriptions(_expenses(spark, data_dir))


# DuckDB statements of the jobs above, over the raw tables (tests).
_INTERVALS_SQL = LEDGER_SQL + f""",
e AS (SELECT *, {sql_desc_norm('description')} AS desc_norm FROM ledger WHERE amount < 0),
dated AS (
  SELECT file_name, line_no,
         date - lag(date) OVER (PARTITION BY account_id, desc_norm ORDER BY date, file_name, ord_pos) AS gap
  FROM e WHERE date IS NOT NULL
),
intervals AS (
  SELECT e.*, CAST(d.gap AS INTEGER) AS gap_days FROM e LEFT JOIN dated d USING (file_name, line_no)
)"""

PAYMENT_INTERVALS_SQL = _INTERVALS_SQL + """
SELECT file_name, line_no, account_id, desc_norm, date, gap_days FROM intervals"""

_SERIES_SQL = _INTERVALS_SQL + """,
cat_counts AS (SELECT account_id, desc_norm, category, count(*) AS n FROM intervals GROUP BY ALL),
cat_mode AS (SELECT account_id, desc_norm, category FROM cat_counts
             QUALIFY row_number() OVER (PARTITION BY account_id, desc_norm ORDER BY n DESC, category) = 1),
first_rows AS (SELECT account_id, desc_norm, description AS example_description FROM intervals
               QUALIFY row_number() OVER (PARTITION BY account_id, desc_norm ORDER BY ord_date, file_name, ord_pos) = 1),
stats AS (
  SELECT account_id, desc_norm, count(*) AS n_payments,
         CAST(avg(amount) AS DOUBLE) AS avg_amount, stddev_pop(CAST(amount AS DOUBLE)) AS std_amount,
         avg(gap_days) AS mean_interval_days, stddev_pop(CAST(gap_days AS DOUBLE)) AS std_interval_days,
         count(gap_days) AS n_gaps, min(date) AS first_date, max(date) AS last_date
  FROM intervals GROUP BY ALL
),
series AS (
  SELECT s.account_id, s.desc_norm, f.example_description, c.category, s.n_payments, s.avg_amount, s.std_amount,
         s.mean_interval_days, s.std_interval_days, s.first_date, s.last_date
  FROM stats s JOIN cat_mode c USING (account_id, desc_norm) JOIN first_rows f USING (account_id, desc_norm)
  WHERE s.n_payments >= 3 AND s.n_gaps >= 1 AND s.mean_interval_days BETWEEN 26 AND 34
)"""

FIND_RECURRING_SQL = _SERIES_SQL + "\nSELECT * FROM series"

RECURRING_DETAILS_SQL = _SERIES_SQL + """
SELECT i.account_id, i.desc_norm, i.file_name, i.line_no, i.date, i.description, i.amount, i.category
FROM intervals i SEMI JOIN series s ON s.account_id = i.account_id AND s.desc_norm = i.desc_norm"""

RECURRING_COMMITMENT_SQL = _SERIES_SQL + """
SELECT account_id, count(*) AS n_series, sum(avg_amount) AS monthly_total, max(last_date) AS last_payment
FROM series GROUP BY account_id"""

UPCOMING_PAYMENTS_SQL = _SERIES_SQL + """,
latest AS (SELECT account_id, max(date) AS as_of FROM ledger GROUP BY account_id),
due AS (SELECT s.*, l.as_of, last_date + CAST(floor(mean_interval_days + 0.5) AS INTEGER) AS next_date
        FROM series s JOIN latest l USING (account_id))
SELECT account_id, desc_norm, example_description, category, last_date, as_of, next_date, avg_amount AS amount,
       CAST(next_date - as_of AS INTEGER) AS days_left, next_date - as_of < -4 AS stopped FROM due"""

TOP_EXPENSES_SQL = LEDGER_SQL + """
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY amount, ord_date, file_name, ord_pos) AS INTEGER) AS rank,
       file_name, line_no, date, description, amount, category
FROM ledger WHERE amount < 0
QUALIFY rank <= 10"""

TOP_EXPENSES_ALL_ACCOUNTS_SQL = LEDGER_SQL + """
SELECT CAST(row_number() OVER (ORDER BY amount, ord_date, file_name, ord_pos) AS INTEGER) AS rank,
       account_id, file_name, line_no, date, description, amount, category
FROM ledger WHERE amount < 0
QUALIFY rank <= 10"""

LEDGER_LISTING_SQL = LEDGER_SQL + """
SELECT file_name, line_no, account_id, date,
       row_number() OVER (PARTITION BY account_id ORDER BY ord_date, file_name, ord_pos) AS asc_pos,
       row_number() OVER (PARTITION BY account_id ORDER BY date IS NULL, date DESC, file_name DESC, ord_pos DESC) AS desc_pos
FROM ledger"""

TOP_RECURRING_SQL = _SERIES_SQL + """
SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY n_payments DESC, last_date DESC, desc_norm) AS INTEGER) AS rank
FROM series QUALIFY rank <= 20"""

FIND_RECURRING_ALL_ACCOUNTS_SQL = LEDGER_SQL + f""",
e AS (SELECT *, {sql_desc_norm('description')} AS desc_norm FROM ledger WHERE amount < 0),
dated AS (
  SELECT file_name, line_no,
         date - lag(date) OVER (PARTITION BY desc_norm ORDER BY date, file_name, ord_pos) AS gap
  FROM e WHERE date IS NOT NULL
),
intervals AS (SELECT e.*, CAST(d.gap AS INTEGER) AS gap_days FROM e LEFT JOIN dated d USING (file_name, line_no)),
cat_counts AS (SELECT desc_norm, category, count(*) AS n FROM intervals GROUP BY ALL),
cat_mode AS (SELECT desc_norm, category FROM cat_counts
             QUALIFY row_number() OVER (PARTITION BY desc_norm ORDER BY n DESC, category) = 1),
first_rows AS (SELECT desc_norm, description AS example_description FROM intervals
               QUALIFY row_number() OVER (PARTITION BY desc_norm ORDER BY ord_date, file_name, ord_pos) = 1),
stats AS (
  SELECT desc_norm, count(*) AS n_payments,
         CAST(avg(amount) AS DOUBLE) AS avg_amount, stddev_pop(CAST(amount AS DOUBLE)) AS std_amount,
         avg(gap_days) AS mean_interval_days, stddev_pop(CAST(gap_days AS DOUBLE)) AS std_interval_days,
         count(gap_days) AS n_gaps, min(date) AS first_date, max(date) AS last_date,
         count(DISTINCT account_id) AS accounts
  FROM intervals GROUP BY ALL
)
SELECT s.desc_norm, f.example_description, c.category, s.n_payments, s.avg_amount, s.std_amount,
       s.mean_interval_days, s.std_interval_days, s.first_date, s.last_date, s.accounts
FROM stats s JOIN cat_mode c USING (desc_norm) JOIN first_rows f USING (desc_norm)
WHERE s.n_payments >= 3 AND s.n_gaps >= 1 AND s.mean_interval_days BETWEEN 26 AND 34"""
