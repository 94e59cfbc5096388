"""Daily series per account: flows, closing balance, running net and their stats.

Daily rows are produced by one aggregate over the ledger (partial aggregation
absorbs a dominant account); windows only ever run over these per-day rows,
whose number per account is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.operators.frames import ACCOUNT, as_list, cond_sum, money_sum
from saldo.operators.ledger import account_order

FLOW_METRICS = ("net", "income", "expense_abs")
LEVEL_METRICS = ("balance", "cum_net")


def daily_flows(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Per observed day: net, income (type income), expense (type expense) and -expense."""
    k = as_list(keys)
    return (
        ledger.where(F.col("date").isNotNull())
        .groupBy(*k, "date")
        .agg(
            money_sum(F.col("amount")).alias("net"),
            cond_sum(F.col("type") == "income", F.col("amount")).alias("income"),
            cond_sum(F.col("type") == "expense", F.col("amount")).alias("expense"),
        )
        .withColumn("expense_abs", (-F.col("expense")).cast("decimal(28,2)"))
    )


def daily_balance(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Closing balance per day: the balance of the day's last line in account order
    among lines that carry one.  Days without a known balance are absent."""
    k = as_list(keys)
    known = ledger.where(F.col("balance").isNotNull() & F.col("date").isNotNull())
    return known.groupBy(*k, "date").agg(
        F.max_by(F.col("balance"), account_order()).alias("balance")
    )


def cumulative_net(flows: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Running total of daily net from zero, per group, over observed days."""
    k = as_list(keys)
    w = Window.partitionBy(*k).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flows.select(*k, "date", "net", F.sum("net").over(w).cast("decimal(28,2)").alias("cum_net"))


def daily_summary(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Flows and closing balance of every observed day from one aggregate.

    ``balance`` is NULL on days without a known balance (``max_by`` ignores
    rows whose ordering value is NULL).
    """
    k = as_list(keys)
    known = F.when(F.col("balance").isNotNull(), account_order())
    return (
        ledger.where(F.col("date").isNotNull())
        .groupBy(*k, "date")
        .agg(
            money_sum(F.col("amount")).alias("net"),
            cond_sum(F.col("type") == "income", F.col("amount")).alias("income"),
            cond_sum(F.col("type") == "expense", F.col("amount")).alias("expense"),
            F.max_by(F.col("balance"), known).alias("balance"),
        )
        .withColumn("expense_abs", (-F.col("expense")).cast("decimal(28,2)"))
    )


def metric_series(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """All five daily metrics in one long table ``(keys, metric, is_level, date, value)``.

    Levels: balance and cumulative net.  Flows: net, income and absolute expense.
    One aggregate over the ledger, one window over its per-day rows, then
    ``unpivot``; days without a known balance have no balance row.
    """
    k = as_list(keys)
    daily = daily_summary(ledger, k).withColumn(
        "cum_net",
        F.sum("net")
        .over(Window.partitionBy(*k).orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
        .cast("decimal(28,2)"),
    )
    daily = daily.withColumn("balance", F.col("balance").cast("decimal(28,2)"))
    long = daily.unpivot([*k, "date"], ["balance", "cum_net", *FLOW_METRICS], "metric", "value")
    return long.where(F.col("value").isNotNull()).select(
        *k,
        "metric",
        F.col("metric").isin(*LEVEL_METRICS).alias("is_level"),
        "date",
        F.col("value").cast("decimal(28,2)").alias("value"),
    )


def filter_date_range(series: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with ``start <= date <= end`` (either bound optional); values unchanged,
    so running totals keep the history before ``start``."""
    out = series
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    return out


def level_stats(series: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Start, end, change, min and max of each level series."""
    k = as_list(keys)
    return (
        series.where(F.col("is_level"))
        .groupBy(*k, "metric")
        .agg(
            F.min_by("value", "date").alias("start"),
            F.max_by("value", "date").alias("end"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .select(
            *k, "metric", "start", "end",
            (F.col("end") - F.col("start")).cast("decimal(28,2)").alias("change"),
            "min", "max",
        )
    )


def flow_stats(series: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Sum, observed days, mean per observed day, min and max of each flow series."""
    k = as_list(keys)
    return (
        series.where(~F.col("is_level"))
        .groupBy(*k, "metric")
        .agg(
            F.sum("value").cast("decimal(28,2)").alias("total"),
            F.count(F.lit(1)).alias("days"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .select(
            *k, "metric", "total", "days",
            (F.col("total").cast("double") / F.col("days")).alias("mean"),
            "min", "max",
        )
    )


HISTOGRAM_BINS = 30


def flow_histogram(series: DataFrame, keys: Sequence[str] = ACCOUNT, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Days per equal-width value bin of each flow series.

    bin = 1 + floor(bins * (v - lo) / (hi - lo)), computed exactly on decimals;
    the maximum goes to the last bin and a constant series to bin 1.
    """
    k = as_list(keys)
    w = Window.partitionBy(*k, "metric")
    flows = series.where(~F.col("is_level")).withColumns(
        {"lo": F.min("value").over(w), "hi": F.max("value").over(w)}
    )
    lo, hi = F.col("lo"), F.col("hi")
    idx = F.expr(f"cast(({bins} * (value - lo)) div (hi - lo) as int)")
    binned = flows.withColumn(
        "bin",
        F.when(hi == lo, F.lit(1)).otherwise(F.least(F.lit(bins), idx + 1)),
    )
    width = (hi.cast("double") - lo.cast("double")) / F.lit(bins)
    return (
        binned.groupBy(*k, "metric", "bin")
        .agg(F.count(F.lit(1)).alias("days"), F.first("lo").alias("lo"), F.first("hi").alias("hi"))
        .select(
            *k, "metric", "bin",
            (lo.cast("double") + (F.col("bin") - 1) * width).alias("bin_lo"),
            (lo.cast("double") + F.col("bin") * width).alias("bin_hi"),
            "days",
        )
    )


def approx_daily_spend_quantiles(flows: DataFrame, keys: Sequence[str] = ACCOUNT, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of daily absolute spending per group.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    days / accuracy) and returns values that occur in the data.
    """
    k = as_list(keys)
    q = F.percentile_approx(F.col("expense_abs").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return flows.groupBy(*k).agg(F.count(F.lit(1)).alias("days"), q.alias("q")).select(
        *k, "days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
