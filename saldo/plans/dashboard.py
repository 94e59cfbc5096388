"""The dashboard's tables for a chosen period, from a ledger that is kept.

The ledger is built once for the tables of a folder and stored by year; every
later view of a year or month reads only that year's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.operators import forecast as FC
from saldo.operators import recurring as RC
from saldo.operators import reports as R
from saldo.operators import series as S
from saldo.plans.common import LEDGER_TABLES, ledger_plan
from saldo.plans.ledger_jobs import read_ledger, write_ledger
from saldo.session import cut_lineage, exists, keep_result, new_output_dir, result_dir

#: The column that each table is added up by in the overview of a dashboard.
TOTALS = {
    "filter_period": "amount",
    "totals": "net",
    "monthly_income_expense": "net",
    "monthly_category_breakdown": "amount",
    "top_expenses": "amount",
    "heatmap_weekday": "spend",
    "heatmap_day_of_month": "spend",
    "find_recurring": "avg_amount",
    "history_with_forecast": "net",
    "metric_series": "value",
}


def kept_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger of a data folder, built first if there is none."""
    path = result_dir(spark, "ledger", data_dir, LEDGER_TABLES)
    if not exists(spark, path):
        written = new_output_dir(spark, "ledger")
        write_ledger(ledger_plan(spark, data_dir, whole_lines=True), written)
        keep_result(spark, written, path)
    return read_ledger(spark, path)


def dashboard_tables(spark: SparkSession, ledger: DataFrame, year=None, month: str | None = None) -> dict[str, DataFrame]:
    """All tables of the dashboard from the rows of one period alone: gaps between
    payments, running totals and forecasts start anew in it."""
    rows = cut_lineage(R.filter_period(ledger, year, month), spark, "period")
    monthly = cut_lineage(R.monthly_cashflow(rows), spark, "monthly_cashflow")
    return {
        "filter_period": rows,
        "totals": R.totals(rows),
        "monthly_income_expense": R.monthly_income_expense(rows),
        "monthly_category_breakdown": R.monthly_category_breakdown(rows),
        "top_expenses": RC.top_expenses(rows),
        "heatmap_weekday": R.heatmap_weekday(rows),
        "heatmap_day_of_month": R.heatmap_day_of_month(rows),
        "find_recurring": RC.find_recurring(rows),
        "history_with_forecast": FC.history_with_forecast(monthly, FC.forecast_seasonal(monthly)),
        "metric_series": S.metric_series(rows),
    }


def dashboard_reports(spark: SparkSession, data_dir: str, year=2024, month: str | None = None) -> DataFrame:
    """Write every dashboard table of a period, and return for each table and
    account the number of rows and the total of its main column."""
    out, found = new_output_dir(spark, "dashboard"), None
    for name, table in dashboard_tables(spark, kept_ledger(spark, data_dir), year, month).items():
        table.write.parquet(f"{out}/{name}")
        total = F.coalesce(F.sum(F.col(TOTALS[name])).cast("double"), F.lit(0.0)).alias("total")
        stored = spark.read.schema(table.schema).parquet(f"{out}/{name}")
        part = stored.groupBy(F.lit(name).alias("report"), "account_id").agg(F.count("*").alias("rows"), total)
        found = part if found is None else found.unionByName(part)
    return found
