"""Each query's Spark plan against an independent DuckDB statement of it,
over the regular tables and over the odd-rows copy (nulls, repeats, junk)."""

from __future__ import annotations

import pytest

from compare import assert_same, duck, duck_rows, spark_rows
from saldo.plans import customers, forecast, ledger_jobs, maintenance, recurring, reports, series

CASES = [
    ("build_ledger", ledger_jobs.build_ledger, ledger_jobs.BUILD_LEDGER_SQL),
    ("parse_dates", ledger_jobs.parse_dates, ledger_jobs.PARSE_DATES_SQL),
    ("parse_amounts", ledger_jobs.parse_amounts, ledger_jobs.PARSE_AMOUNTS_SQL),
    ("extract_merchant", ledger_jobs.extract_merchant, ledger_jobs.EXTRACT_MERCHANT_SQL),
    ("normalize_description", ledger_jobs.normalize_description, ledger_jobs.NORMALIZE_DESCRIPTION_SQL),
    ("rules_table", ledger_jobs.rules_table, ledger_jobs.RULES_TABLE_SQL),
    ("overrides_table", ledger_jobs.overrides_table, ledger_jobs.OVERRIDES_TABLE_SQL),
    ("categorize", ledger_jobs.categorize, ledger_jobs.CATEGORIZE_SQL),
    ("apply_overrides", ledger_jobs.apply_overrides, ledger_jobs.APPLY_OVERRIDES_SQL),
    ("rule_coverage", ledger_jobs.rule_coverage, ledger_jobs.RULE_COVERAGE_SQL),
    ("rule_usage", ledger_jobs.rule_usage, ledger_jobs.RULE_USAGE_SQL),
    ("totals", reports.totals, reports.TOTALS_SQL),
    ("monthly_income_expense", reports.monthly_income_expense, reports.MONTHLY_INCOME_EXPENSE_SQL),
    ("monthly_cashflow", reports.monthly_cashflow, reports.MONTHLY_CASHFLOW_SQL),
    ("monthly_cashflow_by_currency", reports.monthly_cashflow_by_currency, reports.MONTHLY_CASHFLOW_BY_CURRENCY_SQL),
    ("monthly_category_breakdown", reports.monthly_category_breakdown, reports.MONTHLY_CATEGORY_BREAKDOWN_SQL),
    ("heatmap_weekday", reports.heatmap_weekday, reports.HEATMAP_WEEKDAY_SQL),
    ("heatmap_day_of_month", reports.heatmap_day_of_month, reports.HEATMAP_DAY_OF_MONTH_SQL),
    ("uncategorized_worklist", reports.uncategorized_worklist, reports.UNCATEGORIZED_WORKLIST_SQL),
    ("merchant_category_mode", reports.merchant_category_mode, reports.MERCHANT_CATEGORY_MODE_SQL),
    ("description_merchant_mode", reports.description_merchant_mode, reports.DESCRIPTION_MERCHANT_MODE_SQL),
    ("category_list", reports.category_list, reports.CATEGORY_LIST_SQL),
    ("expenses_only", reports.expenses_only, reports.EXPENSES_ONLY_SQL),
    ("split_labelled", reports.split_labelled, reports.SPLIT_LABELLED_SQL),
    ("filter_period", reports.filter_period, reports.FILTER_PERIOD_SQL),
    ("calendar_columns", reports.calendar_columns, reports.CALENDAR_COLUMNS_SQL),
    ("account_overview", reports.account_overview, reports.ACCOUNT_OVERVIEW_SQL),
    ("category_trend", reports.category_trend, reports.CATEGORY_TREND_SQL),
    ("daily_flows", series.daily_flows, series.DAILY_FLOWS_SQL),
    ("daily_balance", series.daily_balance, series.DAILY_BALANCE_SQL),
    ("cumulative_net", series.cumulative_net, series.CUMULATIVE_NET_SQL),
    ("metric_series", series.metric_series, series.METRIC_SERIES_SQL + "\nSELECT * FROM series"),
    ("filter_date_range", series.filter_date_range, series.FILTER_DATE_RANGE_SQL),
    ("level_stats", series.level_stats, series.LEVEL_STATS_SQL),
    ("flow_stats", series.flow_stats, series.FLOW_STATS_SQL),
    ("flow_histogram", series.flow_histogram, series.FLOW_HISTOGRAM_SQL),
    ("trend_slope", series.trend_slope, series.TREND_SLOPE_SQL),
    ("forecast_seasonal", forecast.forecast_seasonal, forecast.FORECAST_SEASONAL_SQL),
    ("history_with_forecast", forecast.history_with_forecast, forecast.HISTORY_WITH_FORECAST_SQL),
    ("forecast_backtest", forecast.forecast_backtest, forecast.FORECAST_BACKTEST_SQL),
    ("payment_intervals", recurring.payment_intervals, recurring.PAYMENT_INTERVALS_SQL),
    ("find_recurring", recurring.find_recurring, recurring.FIND_RECURRING_SQL),
    ("recurring_details", recurring.recurring_details, recurring.RECURRING_DETAILS_SQL),
    ("recurring_commitment", recurring.recurring_commitment, recurring.RECURRING_COMMITMENT_SQL),
    ("upcoming_payments", recurring.upcoming_payments, recurring.UPCOMING_PAYMENTS_SQL),
    ("top_expenses", recurring.top_expenses, recurring.TOP_EXPENSES_SQL),
    ("top_recurring", recurring.top_recurring, recurring.TOP_RECURRING_SQL),
    ("find_recurring_all_accounts", recurring.find_recurring_all_accounts, recurring.FIND_RECURRING_ALL_ACCOUNTS_SQL),
    ("dashboard_summary", ledger_jobs.dashboard_summary, ledger_jobs.DASHBOARD_SUMMARY_SQL),
    ("upsert_overrides", maintenance.upsert_overrides, maintenance.UPSERT_OVERRIDES_SQL),
    ("relabel_after_edits", maintenance.relabel_after_edits, maintenance.RELABEL_AFTER_EDITS_SQL),
    ("export_ledger_csv", maintenance.export_ledger_csv, maintenance.EXPORT_LEDGER_CSV_SQL),
    ("top_expenses_all_accounts", recurring.top_expenses_all_accounts, recurring.TOP_EXPENSES_ALL_ACCOUNTS_SQL),
    ("ledger_listing", recurring.ledger_listing, recurring.LEDGER_LISTING_SQL),
    ("dedupe_statement_lines", maintenance.dedupe_statement_lines, maintenance.DEDUPE_STATEMENT_LINES_SQL),
    ("validate_statement_lines", maintenance.validate_statement_lines, maintenance.VALIDATE_STATEMENT_LINES_SQL),
    ("monthly_cashflow_account_currency", customers.monthly_cashflow_account_currency, customers.MONTHLY_CASHFLOW_ACCOUNT_CURRENCY_SQL),
    ("customer_net_worth", customers.customer_net_worth, customers.CUSTOMER_NET_WORTH_SQL),
    ("reconcile_balances", customers.reconcile_balances, customers.RECONCILE_BALANCES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    got = job(spark, data_dir)
    cols = got.columns
    assert_same(spark_rows(got, cols), duck_rows(duck(data_dir), sql, cols))
