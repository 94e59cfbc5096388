"""Seasonal cash-flow forecast over monthly history.

Per account: h observed months, the last observed month, the overall mean
net and the mean net per calendar month.  Forecast months are generated with
``sequence``/``explode`` from the last month and looked up against the
per-calendar-month means; all inputs are monthly aggregates, so the plan is
small whatever the ledger size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.frames import ACCOUNT, as_list, exact_mean

FORECAST_PERIODS = 6
MIN_HISTORY = 6


def forecast_seasonal(
    monthly: DataFrame,
    periods: int = FORECAST_PERIODS,
    min_history: int = MIN_HISTORY,
    keys: Sequence[str] = ACCOUNT,
) -> DataFrame:
    """Net for the ``periods`` months after each group's last observed month.

    With at least ``min_history`` observed months: the mean net of the same
    calendar month, or the overall mean if that month was never observed;
    with fewer, the overall mean.  Groups with fewer than two months give no
    rows.  ``income`` and ``expense`` are NULL.
    """
    k = as_list(keys)
    summary = monthly.groupBy(*k).agg(
        F.count(F.lit(1)).alias("h"),
        F.max("month").alias("last_month"),
        exact_mean(F.col("net")).alias("overall"),
    ).where(F.col("h") >= 2)
    by_moy = monthly.groupBy(*k, F.month("month").alias("moy")).agg(
        exact_mean(F.col("net")).alias("moy_mean")
    )
    ahead = summary.select(
        *k, "h", "overall",
        F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"),
        "last_month",
    ).withColumn("month", F.add_months("last_month", F.col("step")))
    ahead = ahead.withColumn("moy", F.month("month"))
    joined = ahead.join(by_moy, [*k, "moy"], "left")
    net = F.when(F.col("h") >= min_history, F.coalesce("moy_mean", "overall")).otherwise(F.col("overall"))
    return joined.select(
        *k,
        "month",
        F.lit(None).cast("double").alias("income"),
        F.lit(None).cast("double").alias("expense"),
        net.alias("net"),
    )


def history_with_forecast(monthly: DataFrame, forecast: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Observed months (kind ``history``) and forecast months (kind ``forecast``)."""
    k = as_list(keys)
    cols = ["income", "expense", "net"]
    hist = monthly.select(*k, "month", F.lit("history").alias("kind"), *[F.col(c).cast("double").alias(c) for c in cols])
    fc = forecast.select(*k, "month", F.lit("forecast").alias("kind"), *[F.col(c).cast("double").alias(c) for c in cols])
    return hist.unionByName(fc)


def forecast_backtest(
    monthly: DataFrame,
    cutoff: str,
    periods: int = FORECAST_PERIODS,
    min_history: int = MIN_HISTORY,
    keys: Sequence[str] = ACCOUNT,
) -> DataFrame:
    """Forecast from months up to ``cutoff`` and compare with what was observed."""
    k = as_list(keys)
    history = monthly.where(F.col("month") <= F.lit(cutoff).cast("date"))
    fc = forecast_seasonal(history, periods, min_history, k).select(*k, "month", F.col("net").alias("forecast"))
    actual = monthly.select(*k, "month", F.col("net").cast("double").alias("actual"))
    return fc.join(actual, [*k, "month"], "left").select(
        *k, "month", "forecast", "actual", (F.col("forecast") - F.col("actual")).alias("error")
    )
