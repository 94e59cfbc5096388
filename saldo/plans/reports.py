"""Report jobs over the ledger of a data folder, one result table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.operators import reports as R
from saldo.operators.ledger import LEDGER_COLUMNS
from saldo.plans.common import LEDGER_SQL, ledger_plan, sql_strip
from saldo.session import cut_lineage, read_table

# Year the dashboard views below are fixed to.
DASHBOARD_YEAR = 2024
DASHBOARD_MONTH = "2024-03"


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total income, expense and net per account over the whole ledger."""
    return R.totals(ledger_plan(spark, data_dir))


def monthly_income_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly income and expense per account, split by the ledger's income/expense type."""
    return R.monthly_income_expense(ledger_plan(spark, data_dir))


def monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly income, expense and net per account from dates and amount signs (observed months)."""
    return R.monthly_cashflow(ledger_plan(spark, data_dir))


def monthly_cashflow_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cash flow per account and currency; amounts are never converted."""
    return R.monthly_cashflow_by_currency(ledger_plan(spark, data_dir))


def _grid(spark: SparkSession, cells: DataFrame, row: str, col: str, value: str) -> DataFrame:
    # The cells are read three times by the grid; store them once.
    stored = cut_lineage(cells, spark, "grid_cells")
    return R.zero_filled_grid(stored, ["account_id"], row, col, value)


def monthly_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending per month and category per account as a zero-filled long grid."""
    cells = R.monthly_category_cells(ledger_plan(spark, data_dir, whole_lines=True))
    return _grid(spark, cells, "month", "category", "amount")


def heatmap_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending by weekday and month per account, zero-filled, for a calendar heat map."""
    cells = R.heatmap_cells(ledger_plan(spark, data_dir), "weekday")
    return _grid(spark, cells, "weekday", "month_str", "spend")


def heatmap_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending by day of month and month per account, zero-filled, for a calendar heat map."""
    cells = R.heatmap_cells(ledger_plan(spark, data_dir), "dom")
    return _grid(spark, cells, "dom", "month_str", "spend")


def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed account with its ledger activity and lines dated after closing."""
    return R.account_overview(read_table(spark, data_dir, "accounts"), ledger_plan(spark, data_dir))


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of spending per account and category."""
    return R.category_trend(monthly_category_breakdown(spark, data_dir))


def uncategorized_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncategorised descriptions per account with their count and total, most frequent first."""
    return R.uncategorized_worklist(ledger_plan(spark, data_dir))


def merchant_category_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common category of each merchant among labelled lines, per account."""
    return R.merchant_category_mode(ledger_plan(spark, data_dir))


def description_merchant_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common merchant of each description, per account."""
    return R.description_merchant_mode(ledger_plan(spark, data_dir))


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories in use per account: the allowed targets of suggestions."""
    return R.category_list(ledger_plan(spark, data_dir))


def expenses_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending lines of the ledger with the positive spend amount."""
    return R.expenses_only(ledger_plan(spark, data_dir, whole_lines=True))


def split_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each ledger line carries a usable category label."""
    return R.split_labelled(ledger_plan(spark, data_dir)).select(
        "file_name", "line_no", "account_id", "category", "labelled"
    )


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines of March 2024 (year and month filter together)."""
    return ledger_plan(
        spark, data_dir, period=lambda lines: R.filter_period(lines, DASHBOARD_YEAR, DASHBOARD_MONTH)
    ).select(*LEDGER_COLUMNS)


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, weekday, day of month and month label of every ledger line."""
    return R.calendar_columns(ledger_plan(spark, data_dir))


# DuckDB statements of the reports above, over the raw tables (tests).

TOTALS_SQL = LEDGER_SQL + """
SELECT account_id,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'income'), 0) AS DECIMAL(28,2)) AS income,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(28,2)) AS expense,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net
FROM ledger GROUP BY account_id"""

MONTHLY_INCOME_EXPENSE_SQL = LEDGER_SQL + """
SELECT account_id, month,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'income'), 0) AS DECIMAL(28,2)) AS income,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(28,2)) AS expense,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net
FROM ledger WHERE month IS NOT NULL GROUP BY account_id, month"""

MONTHLY_CASHFLOW_SQL = LEDGER_SQL + """
SELECT account_id, month,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS income,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS expense,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net
FROM ledger WHERE date IS NOT NULL GROUP BY account_id, month"""

MONTHLY_CASHFLOW_BY_CURRENCY_SQL = LEDGER_SQL + f"""
SELECT account_id, upper({sql_strip('currency')}) AS currency, month,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS income,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS expense,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net
FROM ledger WHERE date IS NOT NULL GROUP BY ALL"""

MONTHLY_CATEGORY_BREAKDOWN_SQL = LEDGER_SQL + """,
e AS (SELECT * FROM ledger WHERE amount < 0 AND month IS NOT NULL),
cells AS (SELECT account_id, month, category, sum(amount) AS amount FROM e GROUP BY ALL),
months AS (SELECT DISTINCT account_id, month FROM e),
cats AS (SELECT DISTINCT account_id, category FROM e)
SELECT m.account_id, m.month, c.category, CAST(coalesce(x.amount, 0) AS DECIMAL(28,2)) AS amount
FROM months m JOIN cats c USING (account_id)
LEFT JOIN cells x ON x.account_id = m.account_id AND x.month = m.month AND x.category = c.category"""

HEATMAP_WEEKDAY_SQL = LEDGER_SQL + """,
e AS (SELECT account_id, CAST(isodow(date) - 1 AS INTEGER) AS weekday, strftime(date, '%Y-%m') AS month_str, -amount AS spend
      FROM ledger WHERE amount < 0 AND date IS NOT NULL),
cells AS (SELECT account_id, weekday, month_str, sum(spend) AS spend FROM e GROUP BY ALL),
a AS (SELECT DISTINCT account_id, weekday FROM e),
b AS (SELECT DISTINCT account_id, month_str FROM e)
SELECT a.account_id, a.weekday, b.month_str, CAST(coalesce(c.spend, 0) AS DECIMAL(28,2)) AS spend
FROM a JOIN b USING (account_id)
LEFT JOIN cells c ON c.account_id = a.account_id AND c.weekday = a.weekday AND c.month_str = b.month_str"""

HEATMAP_DAY_OF_MONTH_SQL = LEDGER_SQL + """,
e AS (SELECT account_id, CAST(day(date) AS INTEGER) AS dom, strftime(date, '%Y-%m') AS month_str, -amount AS spend
      FROM ledger WHERE amount < 0 AND date IS NOT NULL),
cells AS (SELECT account_id, dom, month_str, sum(spend) AS spend FROM e GROUP BY ALL),
a AS (SELECT DISTINCT account_id, dom FROM e),
b AS (SELECT DISTINCT account_id, month_str FROM e)
SELECT a.account_id, a.dom, b.month_str, CAST(coalesce(c.spend, 0) AS DECIMAL(28,2)) AS spend
FROM a JOIN b USING (account_id)
LEFT JOIN cells c ON c.account_id = a.account_id AND c.dom = a.dom AND c.month_str = b.month_str"""

UNCATEGORIZED_WORKLIST_SQL = LEDGER_SQL + """
SELECT account_id, description, count(*) AS n, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM ledger WHERE category = 'Uncategorized' GROUP BY ALL"""

MERCHANT_CATEGORY_MODE_SQL = LEDGER_SQL + """,
c AS (SELECT account_id, merchant, category, count(*) AS n FROM ledger
      WHERE category IS NOT NULL AND category <> 'Uncategorized' GROUP BY ALL)
SELECT account_id, merchant, category, n FROM c
QUALIFY row_number() OVER (PARTITION BY account_id, merchant ORDER BY n DESC, category) = 1"""

DESCRIPTION_MERCHANT_MODE_SQL = LEDGER_SQL + """,
c AS (SELECT account_id, description, merchant, count(*) AS n FROM ledger GROUP BY ALL)
SELECT account_id, description, merchant FROM c
QUALIFY row_number() OVER (PARTITION BY account_id, description ORDER BY n DESC, merchant) = 1"""

CATEGORY_LIST_SQL = LEDGER_SQL + """
SELECT DISTINCT account_id, category FROM ledger WHERE category IS NOT NULL AND category <> 'Uncategorized'"""

EXPENSES_ONLY_SQL = LEDGER_SQL + """
SELECT account_id, file_name, line_no, date, posting_date, description, merchant, amount, balance,
       currency, type, year, month, category, -amount AS spend FROM ledger WHERE amount < 0"""

SPLIT_LABELLED_SQL = LEDGER_SQL + """
SELECT file_name, line_no, account_id, category,
       (category IS NOT NULL AND category <> 'Uncategorized') AS labelled FROM ledger"""

FILTER_PERIOD_SQL = LEDGER_SQL + """
SELECT account_id, file_name, line_no, date, posting_date, description, merchant, amount, balance,
       currency, type, year, month, category FROM ledger
WHERE year = 2024 AND strftime(month, '%Y-%m') = '2024-03'"""

CALENDAR_COLUMNS_SQL = LEDGER_SQL + """
SELECT file_name, line_no, date, year, month, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CAST(day(date) AS INTEGER) AS dom, strftime(date, '%Y-%m') AS month_str FROM ledger"""

ACCOUNT_OVERVIEW_SQL = LEDGER_SQL + f""",
act AS (SELECT l.account_id, count(*) AS lines, min(l.date) AS first_date, max(l.date) AS last_date,
               CAST(coalesce(sum(l.amount), 0) AS DECIMAL(28,2)) AS net,
               count(*) FILTER (WHERE l.date > a.closed_on) AS lines_after_close
        FROM ledger l LEFT JOIN accounts a USING (account_id) GROUP BY l.account_id)
SELECT a.account_id, a.bank, a.kind, a.currency, {sql_strip('a.nickname')} AS nickname, a.opened_on, a.closed_on,
       coalesce(x.lines, 0) AS lines, x.first_date, x.last_date, CAST(coalesce(x.net, 0) AS DECIMAL(28,2)) AS net,
       coalesce(x.lines_after_close, 0) AS lines_after_close
FROM accounts a LEFT JOIN act x USING (account_id)"""

CATEGORY_TREND_SQL = MONTHLY_CATEGORY_BREAKDOWN_SQL.replace(
    "\nSELECT m.account_id, m.month, c.category,", ",\ngrid AS (SELECT m.account_id, m.month, c.category,", 1
) + """),
s AS (SELECT account_id, category, month, CAST(-amount AS DECIMAL(28,2)) AS spend FROM grid)
SELECT account_id, category, month, spend,
       lag(spend) OVER (PARTITION BY account_id, category ORDER BY month) AS prev_spend,
       CAST(spend - lag(spend) OVER (PARTITION BY account_id, category ORDER BY month) AS DECIMAL(28,2)) AS change
FROM s"""
