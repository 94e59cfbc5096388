"""Forecast jobs over the monthly cash flow of each account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.operators import forecast as FC
from saldo.operators.reports import monthly_cashflow
from saldo.plans.common import ledger_plan
from saldo.plans.reports import MONTHLY_CASHFLOW_SQL
from saldo.session import cut_lineage

# Last month of history used by the back-test.
BACKTEST_CUTOFF = "2024-12-01"


def stored_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cash flow stored once: the forecast reads it in several branches
    (history size, calendar-month means, observed values), and it is small."""
    return cut_lineage(monthly_cashflow(ledger_plan(spark, data_dir)), spark, "monthly_cashflow")


def forecast_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net cash flow of the six months after each account's last observed month, from same-calendar-month means."""
    return FC.forecast_seasonal(stored_monthly(spark, data_dir))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed monthly cash flow (kind history) followed by its seasonal forecast (kind forecast)."""
    monthly = stored_monthly(spark, data_dir)
    return FC.history_with_forecast(monthly, FC.forecast_seasonal(monthly))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the months up to the cut-off, compared with the months actually observed."""
    return FC.forecast_backtest(stored_monthly(spark, data_dir), BACKTEST_CUTOFF)


# DuckDB statements of the jobs above, over the raw tables (tests).
_FORECAST_SQL = MONTHLY_CASHFLOW_SQL.replace(
    "\nSELECT account_id, month,", ",\nmonthly AS (SELECT account_id, month,", 1
) + """ ),
summary AS (SELECT account_id, count(*) AS h, max(month) AS last_month, CAST(avg(net) AS DOUBLE) AS overall
            FROM monthly GROUP BY account_id HAVING count(*) >= 2),
moy AS (SELECT account_id, month(month) AS m, CAST(avg(net) AS DOUBLE) AS moy_mean FROM monthly GROUP BY ALL),
ahead AS (SELECT s.*, CAST(s.last_month + to_months(CAST(k AS INTEGER)) AS DATE) AS month
          FROM summary s, range(1, 7) t(k)),
forecast AS (
  SELECT a.account_id, a.month, CAST(NULL AS DOUBLE) AS income, CAST(NULL AS DOUBLE) AS expense,
         CASE WHEN a.h >= 6 THEN coalesce(m.moy_mean, a.overall) ELSE a.overall END AS net
  FROM ahead a LEFT JOIN moy m ON m.account_id = a.account_id AND m.m = month(a.month)
)"""

FORECAST_SEASONAL_SQL = _FORECAST_SQL + "\nSELECT * FROM forecast"

HISTORY_WITH_FORECAST_SQL = _FORECAST_SQL + """
SELECT account_id, month, 'history' AS kind, CAST(income AS DOUBLE) AS income, CAST(expense AS DOUBLE) AS expense,
       CAST(net AS DOUBLE) AS net FROM monthly
UNION ALL SELECT account_id, month, 'forecast', income, expense, net FROM forecast"""

FORECAST_BACKTEST_SQL = MONTHLY_CASHFLOW_SQL.replace(
    "\nSELECT account_id, month,", ",\nmonthly AS (SELECT account_id, month,", 1
) + """ ),
hist AS (SELECT * FROM monthly WHERE month <= DATE '2024-12-01'),
summary AS (SELECT account_id, count(*) AS h, max(month) AS last_month, CAST(avg(net) AS DOUBLE) AS overall
            FROM hist GROUP BY account_id HAVING count(*) >= 2),
moy AS (SELECT account_id, month(month) AS m, CAST(avg(net) AS DOUBLE) AS moy_mean FROM hist GROUP BY ALL),
ahead AS (SELECT s.*, CAST(s.last_month + to_months(CAST(k AS INTEGER)) AS DATE) AS month
          FROM summary s, range(1, 7) t(k)),
fc AS (
  SELECT a.account_id, a.month,
         CASE WHEN a.h >= 6 THEN coalesce(m.moy_mean, a.overall) ELSE a.overall END AS forecast
  FROM ahead a LEFT JOIN moy m ON m.account_id = a.account_id AND m.m = month(a.month)
)
SELECT f.account_id, f.month, f.forecast, CAST(o.net AS DOUBLE) AS actual, f.forecast - CAST(o.net AS DOUBLE) AS error
FROM fc f LEFT JOIN monthly o ON o.account_id = f.account_id AND o.month = f.month"""
