"""Cash-flow reports, calendar grids and ledger views.

Every report is a grouped aggregate over the ledger with exact decimal sums;
Spark aggregates partially in each task before the shuffle, so a dominant
account adds at most one partial row per task and key.  Grids (month by
category, weekday by month) are built from the aggregated cells, never from
raw rows, so their cost follows the result size.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.calendar import calendar_columns as _calendar, month_start, month_text
from saldo.functions.parsing import strip_space
from saldo.operators.categories import UNCATEGORIZED
from saldo.operators.frames import ACCOUNT, as_list, cond_sum, money_sum


def _flows(df: DataFrame, keys: list[str]) -> DataFrame:
    income = cond_sum(F.col("type") == "income", F.col("amount")).alias("income")
    expense = cond_sum(F.col("type") == "expense", F.col("amount")).alias("expense")
    return (
        df.groupBy(*keys)
        .agg(income, expense)
        .withColumn("net", (F.col("income") + F.col("expense")).cast("decimal(28,2)"))
    )


def totals(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Total income, expense (zero or negative) and net per group, undated rows included."""
    return _flows(ledger, as_list(keys))


def monthly_income_expense(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Income and expense per month split by the ledger's ``type``; both always present."""
    return _flows(ledger.where(F.col("month").isNotNull()), as_list(keys) + ["month"])


def monthly_cashflow(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Monthly income (sum of positive amounts), expense (negative) and net.

    Undated rows are dropped; months without rows are not filled in.
    """
    dated = ledger.where(F.col("date").isNotNull()).withColumn("month", month_start(F.col("date")))
    amt = F.col("amount")
    return (
        dated.groupBy(*as_list(keys), "month")
        .agg(cond_sum(amt > 0, amt).alias("income"), cond_sum(amt < 0, amt).alias("expense"))
        .withColumn("net", (F.col("income") + F.col("expense")).cast("decimal(28,2)"))
    )


def currency_code(c):
    """Currency label as grouped: trimmed and upper-cased, NULL kept."""
    return F.upper(strip_space(c))


def monthly_cashflow_by_currency(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """monthly_cashflow per currency as well; amounts are never converted."""
    with_ccy = ledger.withColumn("currency", currency_code(F.col("currency")))
    return monthly_cashflow(with_ccy, as_list(keys) + ["currency"])


def expenses_only(ledger: DataFrame) -> DataFrame:
    """Spending lines (amount below zero) with ``spend = -amount``."""
    return ledger.where(F.col("amount") < 0).withColumn("spend", -F.col("amount"))


def zero_filled_grid(cells: DataFrame, keys: Sequence[str], row: str, col: str, value: str) -> DataFrame:
    """Zero-filled long grid: per key, every observed ``row`` times every observed ``col``.

    ``cells`` are aggregated values (one row per key, row and column).  Their
    size follows the calendar and the category list, not the data volume;
    when they come from an expensive plan, store them first so that the three
    uses below read them instead of recomputing it.
    """
    k = as_list(keys)
    rows = cells.select(*k, row).distinct()
    cols = cells.select(*k, col).distinct()
    grid = rows.join(cols, k) if k else rows.crossJoin(cols)
    return grid.join(cells, k + [row, col], "left").select(
        *k, row, col, F.coalesce(F.col(value), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias(value)
    )


def monthly_category_cells(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Spending (negative) per month and category, observed cells only."""
    return (
        ledger.where((F.col("amount") < 0) & F.col("month").isNotNull())
        .groupBy(*as_list(keys), "month", "category")
        .agg(money_sum(F.col("amount")).alias("amount"))
    )


def monthly_category_breakdown(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Spending per month and category, kept negative, as a zero-filled long grid."""
    return zero_filled_grid(monthly_category_cells(ledger, keys), keys, "month", "category", "amount")


def heatmap_cells(ledger: DataFrame, axis: str, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Spend per ``axis`` (``weekday`` 0 = Monday, or ``dom``) and ``yyyy-MM``, observed cells."""
    axis_expr = F.weekday("date") if axis == "weekday" else F.dayofmonth("date")
    e = expenses_only(ledger).where(F.col("date").isNotNull())
    return e.groupBy(*as_list(keys), axis_expr.alias(axis), month_text(F.col("date")).alias("month_str")).agg(
        money_sum(F.col("spend")).alias("spend")
    )


def heatmap_weekday(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Spend by weekday (0 = Monday) and ``yyyy-MM``, zero-filled over observed values."""
    return zero_filled_grid(heatmap_cells(ledger, "weekday", keys), keys, "weekday", "month_str", "spend")


def heatmap_day_of_month(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Spend by day of month and ``yyyy-MM``, zero-filled over observed values."""
    return zero_filled_grid(heatmap_cells(ledger, "dom", keys), keys, "dom", "month_str", "spend")


def uncategorized_worklist(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Uncategorised descriptions (compared exactly) with count and total, most frequent first."""
    k = as_list(keys)
    return (
        ledger.where(F.col("category") == UNCATEGORIZED)
        .groupBy(*k, "description")
        .agg(F.count(F.lit(1)).alias("n"), money_sum(F.col("amount")).alias("total_amount"))
        .orderBy(F.col("n").desc())
    )


def labelled_flag():
    return F.col("category").isNotNull() & (F.col("category") != UNCATEGORIZED)


def split_labelled(ledger: DataFrame) -> DataFrame:
    """Every ledger row with ``labelled``: a usable category (not NULL, not Uncategorized)."""
    return ledger.withColumn("labelled", labelled_flag())


def _mode(df: DataFrame, keys: list[str], value: str, with_count: bool) -> DataFrame:
    """Most frequent ``value`` per group; ties go to the smallest by code point.

    Counted per (group, value) first, so a frequent group costs one partial
    row per task before the shuffle.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col(value).alias("v")))
    out = counts.groupBy(*keys).agg(best.alias("b"))
    cols = [*keys, F.col("b.v").alias(value)]
    if with_count:
        cols.append((-F.col("b.neg_n")).alias("n"))
    return out.select(*cols)


def merchant_category_mode(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Most common category of each merchant among labelled lines, with its count."""
    labelled = ledger.where(labelled_flag())
    return _mode(labelled, as_list(keys) + ["merchant"], "category", True)


def description_merchant_mode(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Most common merchant of each description (descriptions compared exactly)."""
    return _mode(ledger, as_list(keys) + ["description"], "merchant", False)


def category_list(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Distinct categories in use per group, without NULL and Uncategorized."""
    return ledger.where(labelled_flag()).select(*as_list(keys), "category").distinct()


def filter_period(ledger: DataFrame, year=None, month: str | None = None) -> DataFrame:
    """Dashboard filter: optional year and optional ``yyyy-MM`` month, combined with AND.

    A year that is not a whole number is ignored; a month text not of the form
    ``yyyy-MM`` matches nothing.  Undated rows never pass while a filter is set.
    Both filters test ``year``, by which stored ledgers are partitioned, so only
    that year's files are read.
    """
    out = ledger
    whole = re.fullmatch(r"\s*([+-]?[0-9]+)(\.0*)?\s*", str(year))
    if whole:
        out = out.where(F.col("year") == int(whole[1]))
    if month is not None:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}", month):
            start = F.try_to_date(F.lit(month + "-01"), "yyyy-MM-dd")
            out = out.where((F.col("year") == int(month[:4])) & (F.col("month") == start))
        else:
            out = out.where(F.lit(False))
    return out


def calendar_columns(ledger: DataFrame) -> DataFrame:
    """Calendar attributes of every ledger line (all NULL for undated lines)."""
    cols = _calendar(F.col("date"))
    return ledger.select("file_name", "line_no", "date", *[c.alias(n) for n, c in cols.items()])


def account_overview(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every account of the account list with its activity in the ledger.

    lines, first and last transaction date, net of all amounts, and
    ``lines_after_close``: dated lines after the account's closing date, a
    sign of money moving on an account marked closed.  Accounts without lines
    show 0 lines.  Lines are summed per day first, so a busy account joins as
    a few rows.
    """
    days = ledger.groupBy("account_id", "date").agg(F.count(F.lit(1)).alias("lines"), money_sum(F.col("amount")).alias("net"))
    activity = days.join(accounts.select("account_id", "closed_on"), "account_id").groupBy("account_id").agg(
        F.sum("lines").alias("lines"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        money_sum(F.col("net")).alias("net"),
        F.sum(F.when(F.col("date") > F.col("closed_on"), F.col("lines"))).alias("lines_after_close"),
    )
    return accounts.join(activity, "account_id", "left").select(
        "account_id",
        "bank",
        "kind",
        "currency",
        strip_space(F.col("nickname")).alias("nickname"),
        "opened_on",
        "closed_on",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        "first_date",
        "last_date",
        F.coalesce("net", F.lit(0)).cast("decimal(28,2)").alias("net"),
        F.coalesce("lines_after_close", F.lit(0)).cast("bigint").alias("lines_after_close"),
    )


def category_trend(breakdown: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Month-over-month spending change per category.

    Input: the zero-filled month-by-category grid (negative amounts).  spend is
    the positive amount, prev_spend that of the previous month of the grid
    (NULL for the first), change = spend - prev_spend.  The window runs over
    one row per month of a category, bounded by the calendar.
    """
    k = as_list(keys)
    w = Window.partitionBy(*k, "category").orderBy("month")
    spend = (-F.col("amount")).cast("decimal(28,2)")
    return breakdown.select(*k, "category", "month", spend.alias("spend")).withColumn(
        "prev_spend", F.lag("spend").over(w)
    ).withColumn("change", (F.col("spend") - F.col("prev_spend")).cast("decimal(28,2)"))
