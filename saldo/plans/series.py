"""Daily-series jobs: flows, balances, running net, stats, trends and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.operators import series as S
from saldo.operators import trend as TR
from saldo.plans.common import LEDGER_SQL, ledger_plan

# Date range of the series view, both ends inclusive.
RANGE_START = "2024-01-01"
RANGE_END = "2024-06-30"


def daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net, income and expense per account over observed days."""
    return S.daily_flows(ledger_plan(spark, data_dir))


def daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing balance of each account on each day with a known balance."""
    return S.daily_balance(ledger_plan(spark, data_dir))


def cumulative_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of daily net per account, from zero."""
    return S.cumulative_net(S.daily_flows(ledger_plan(spark, data_dir)))


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five daily metrics per account in one long table (levels and flows)."""
    return S.metric_series(ledger_plan(spark, data_dir))


def ranged_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily metrics cut to the series date range (running totals keep earlier history)."""
    return S.filter_date_range(S.metric_series(ledger_plan(spark, data_dir)), RANGE_START, RANGE_END)


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily metrics cut to the series date range (running totals keep earlier history)."""
    return ranged_series(spark, data_dir)


def level_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, change, minimum and maximum of each level series in the date range."""
    return S.level_stats(ranged_series(spark, data_dir))


def flow_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, observed days, mean per observed day, minimum and maximum of each flow series."""
    return S.flow_stats(ranged_series(spark, data_dir))


def flow_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per equal-width value bin (30 bins) of each flow series in the date range."""
    return S.flow_histogram(ranged_series(spark, data_dir))


def approx_daily_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily spending per account."""
    return S.approx_daily_spend_quantiles(S.daily_flows(ledger_plan(spark, data_dir)))


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope (units per day) of each daily metric in the date range."""
    return TR.trend_slope(ranged_series(spark, data_dir))


def poly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares polynomial (degree 2) of each daily metric in the date range."""
    return TR.poly_trend(ranged_series(spark, data_dir))


def trend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fitted trend sampled at 200 evenly spaced instants for plotting."""
    return TR.trend_curve(TR.poly_fits(ranged_series(spark, data_dir)))


# DuckDB statements of the jobs above, over the raw tables (tests).
DAILY_FLOWS_SQL = LEDGER_SQL + """
SELECT account_id, date,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'income'), 0) AS DECIMAL(28,2)) AS income,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(28,2)) AS expense,
       CAST(-coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(28,2)) AS expense_abs
FROM ledger WHERE date IS NOT NULL GROUP BY account_id, date"""

DAILY_BALANCE_SQL = LEDGER_SQL + """
SELECT account_id, date, balance FROM ledger WHERE balance IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, date ORDER BY file_name DESC, ord_pos DESC) = 1"""

CUMULATIVE_NET_SQL = LEDGER_SQL + """,
d AS (SELECT account_id, date, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net
      FROM ledger WHERE date IS NOT NULL GROUP BY ALL)
SELECT account_id, date, net,
       CAST(sum(net) OVER (PARTITION BY account_id ORDER BY date) AS DECIMAL(28,2)) AS cum_net FROM d"""

METRIC_SERIES_SQL = LEDGER_SQL + """,
d AS (SELECT account_id, date,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net,
             CAST(coalesce(sum(amount) FILTER (WHERE type = 'income'), 0) AS DECIMAL(28,2)) AS income,
             CAST(-coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(28,2)) AS expense_abs
      FROM ledger WHERE date IS NOT NULL GROUP BY ALL),
b AS (SELECT account_id, date, balance FROM ledger WHERE balance IS NOT NULL AND date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY account_id, date ORDER BY file_name DESC, ord_pos DESC) = 1),
series AS (
  SELECT account_id, 'balance' AS metric, true AS is_level, date, CAST(balance AS DECIMAL(28,2)) AS value FROM b
  UNION ALL SELECT account_id, 'cum_net', true, date,
         CAST(sum(net) OVER (PARTITION BY account_id ORDER BY date) AS DECIMAL(28,2)) FROM d
  UNION ALL SELECT account_id, 'net', false, date, net FROM d
  UNION ALL SELECT account_id, 'income', false, date, income FROM d
  UNION ALL SELECT account_id, 'expense_abs', false, date, expense_abs FROM d
)"""

_RANGED_SQL = METRIC_SERIES_SQL + """,
ranged AS (SELECT * FROM series WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30')"""

FILTER_DATE_RANGE_SQL = _RANGED_SQL + "\nSELECT * FROM ranged"

LEVEL_STATS_SQL = _RANGED_SQL + """
SELECT account_id, metric, arg_min(value, date) AS start, arg_max(value, date) AS "end",
       CAST(arg_max(value, date) - arg_min(value, date) AS DECIMAL(28,2)) AS change,
       min(value) AS min, max(value) AS max
FROM ranged WHERE is_level GROUP BY account_id, metric"""

FLOW_STATS_SQL = _RANGED_SQL + """
SELECT account_id, metric, CAST(sum(value) AS DECIMAL(28,2)) AS total, count(*) AS days,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean, min(value) AS min, max(value) AS max
FROM ranged WHERE NOT is_level GROUP BY account_id, metric"""

FLOW_HISTOGRAM_SQL = _RANGED_SQL + """,
f AS (SELECT *, min(value) OVER w AS lo, max(value) OVER w AS hi FROM ranged WHERE NOT is_level
      WINDOW w AS (PARTITION BY account_id, metric)),
binned AS (SELECT *, CASE WHEN hi = lo THEN 1 ELSE least(30, 1 + CAST(floor(30 * (value - lo) / (hi - lo)) AS INTEGER)) END AS bin FROM f)
SELECT account_id, metric, bin,
       CAST(any_value(lo) AS DOUBLE) + (bin - 1) * (CAST(any_value(hi) AS DOUBLE) - CAST(any_value(lo) AS DOUBLE)) / 30 AS bin_lo,
       CAST(any_value(lo) AS DOUBLE) + bin * (CAST(any_value(hi) AS DOUBLE) - CAST(any_value(lo) AS DOUBLE)) / 30 AS bin_hi,
       count(*) AS days
FROM binned GROUP BY account_id, metric, bin"""

TREND_SLOPE_SQL = _RANGED_SQL + """
SELECT account_id, metric, count(*) AS points,
       regr_slope(CAST(value AS DOUBLE), CAST(date - DATE '1970-01-01' AS DOUBLE)) AS slope
FROM ranged GROUP BY account_id, metric HAVING count(*) >= 2"""
