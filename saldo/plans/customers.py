"""Jobs over current and savings accounts together, per customer or account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.parsing import parse_amount, parse_date
from saldo.operators import customers as CU
from saldo.operators.ledger import distinct_lines, typed_lines
from saldo.operators.maintenance import RAW_TEXT_COLUMNS, dedupe_statement_lines
from saldo.plans.common import sql_amount, sql_date, sql_position, sql_strip
from saldo.session import cut_lineage, read_table

LINE_TABLES = ("statement_lines", "savings_lines")


def _all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of both tables; repeated deliveries count once."""
    current, savings = (read_table(spark, data_dir, name) for name in LINE_TABLES)
    typed = typed_lines(current.unionByName(savings))
    return distinct_lines(typed.select("file_name", "line_no", "account_id", "date", "amount", "balance", "currency"))


def _first_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of both tables without repeats and re-downloaded files."""
    current, savings = (dedupe_statement_lines(read_table(spark, data_dir, name)) for name in LINE_TABLES)
    return current.unionByName(savings).select(
        "file_name",
        "line_no",
        "account_id",
        parse_date(F.col("data_transakcji")).alias("date"),
        parse_amount(F.col("kwota_transakcji")).alias("amount"),
        parse_amount(F.col("saldo_po_transakcji")).alias("balance"),
        F.col("kwota_transakcji").alias("amount_text"),
    )


def own_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of lines that move money between two accounts of one customer."""
    return CU.own_transfers(_first_loads(spark, data_dir), read_table(spark, data_dir, "customer_accounts"))


def customer_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cash flow per customer and currency without own transfers."""
    holders = read_table(spark, data_dir, "customer_accounts")
    # Stored once: the lines feed the pairing and the totals.
    lines = cut_lineage(_first_loads(spark, data_dir).select("file_name", "line_no", "account_id", "date", "amount"), spark, "first_loads")
    return CU.customer_cashflow(lines, CU.own_transfers(lines, holders), holders)


def customer_net_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end wealth per customer and currency."""
    accounts, holders = read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "customer_accounts")
    return CU.customer_net_worth(_all_lines(spark, data_dir), accounts, holders)


def monthly_cashflow_account_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cash flow per account, in the currency of the account list."""
    return CU.monthly_cashflow_account_currency(_all_lines(spark, data_dir), read_table(spark, data_dir, "customer_accounts"))


def reconcile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that the printed balances show to be misread or to follow missing lines."""
    return CU.reconcile_balances(_first_loads(spark, data_dir))


# ---------------------------------------------------------------------------
# The same reports in DuckDB SQL, for tests.
# ---------------------------------------------------------------------------

_TYPED = f"""file_name, line_no, account_id, {sql_date('data_transakcji')} AS date,
  {sql_amount('kwota_transakcji')} AS amount, {sql_amount('saldo_po_transakcji')} AS balance,
  upper({sql_strip('waluta')}) AS code, kwota_transakcji AS amount_text, {sql_position('file_name', 'line_no')} AS pos"""

_BOTH = "(SELECT * FROM statement_lines UNION ALL BY NAME SELECT * FROM savings_lines)"

_ALL_LINES_SQL = f"""WITH typed AS MATERIALIZED (
  SELECT {_TYPED} FROM {_BOTH} QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at) = 1
)"""

_FIRST_LOADS_SQL = f"""WITH typed AS MATERIALIZED (
  SELECT {_TYPED} FROM {_BOTH}
  QUALIFY row_number() OVER (PARTITION BY account_id, line_no, {', '.join(RAW_TEXT_COLUMNS)} ORDER BY loaded_at, file_name) = 1
)"""

MONTHLY_CASHFLOW_ACCOUNT_CURRENCY_SQL = _ALL_LINES_SQL + """
SELECT t.account_id, c.currency, date_trunc('month', date)::DATE AS month,
       coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28,2) AS income,
       coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28,2) AS expense,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS net,
       count(*) FILTER (code <> '' AND code <> c.currency) AS other_lines,
       coalesce(sum(amount) FILTER (code <> '' AND code <> c.currency), 0)::DECIMAL(28,2) AS other_net
FROM typed t LEFT JOIN customer_accounts c USING (account_id) WHERE date IS NOT NULL GROUP BY ALL"""

CUSTOMER_NET_WORTH_SQL = _ALL_LINES_SQL + """,
known AS (
  SELECT t.*, customer_id, c.currency, closed_on FROM typed t
  LEFT JOIN customer_accounts c USING (account_id) LEFT JOIN accounts a USING (account_id)
  WHERE date IS NOT NULL AND balance IS NOT NULL
),
months AS (
  SELECT customer_id, currency, unnest(generate_series(first, last, INTERVAL 1 MONTH))::DATE AS month
  FROM (SELECT customer_id, currency, date_trunc('month', min(date)) AS first, date_trunc('month', max(date)) AS last FROM known GROUP BY ALL)
),
month_ends AS (
  SELECT m.customer_id, m.currency, m.month, account_id, arg_max(balance, (date, file_name, pos)) AS balance
  FROM months m JOIN known k ON m.customer_id IS NOT DISTINCT FROM k.customer_id AND m.currency IS NOT DISTINCT FROM k.currency
    AND k.date <= last_day(m.month) AND (closed_on IS NULL OR closed_on > last_day(m.month))
  GROUP BY ALL
),
sums AS (
  SELECT m.customer_id, m.currency, m.month, coalesce(sum(balance), 0)::DECIMAL(28,2) AS balance, count(balance) AS accounts
  FROM months m LEFT JOIN month_ends e ON m.customer_id IS NOT DISTINCT FROM e.customer_id
    AND m.currency IS NOT DISTINCT FROM e.currency AND m.month = e.month
  GROUP BY ALL
)
SELECT *, (balance - lag(balance) OVER (PARTITION BY customer_id, currency ORDER BY month))::DECIMAL(28,2) AS change FROM sums"""

RECONCILE_BALANCES_SQL = _FIRST_LOADS_SQL + """,
numbered AS (
  SELECT *, row_number() OVER w AS n, sum(coalesce(amount, 0)) OVER w AS total, count(*) FILTER (amount IS NULL) OVER w AS nulls
  FROM typed WINDOW w AS (PARTITION BY account_id ORDER BY file_name, pos ROWS UNBOUNDED PRECEDING)
),
checked AS (
  SELECT *, (lag(balance) OVER w + total - lag(total) OVER w)::DECIMAL(28,2) AS expected, n - lag(n) OVER w AS lines, nulls - lag(nulls) OVER w AS unread
  FROM numbered WHERE balance IS NOT NULL WINDOW w AS (PARTITION BY account_id ORDER BY n)
)
SELECT file_name, line_no, account_id, date, amount_text, balance, expected, (balance - expected)::DECIMAL(28,2) AS difference, lines, unread
FROM checked WHERE balance <> expected"""
