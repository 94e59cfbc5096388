"""Recurring payments, top expenses and date-ordered listings.

Everything here needs lines in *account order* (date, undated last, then file
name, then position in the file).  A full window per account or per
description would put a dominant account or a very frequent description into
one task, so the ordered computations are decomposed:

* gaps between payments are computed on one row per (group, day): the first
  line of a day gets the distance to the previous payment day, later lines of
  the same day 0; only the per-day table is windowed;
* positions in the ledger listing are the row number within a sorted range of
  lines plus the number of lines in the ranges before it;
* statistics of a series of payments, those of its gaps included, come from a
  single aggregate that is partially computed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.text import normalize_description
from saldo.operators.frames import ACCOUNT, as_list, exact_mean
from saldo.operators.ledger import account_order
from saldo.operators.reports import expenses_only
from saldo.session import cut_lineage

# Defaults of recurring-payment detection: at least this many payments whose
# mean gap lies within target +/- tolerance days (inclusive).
MIN_OCCURRENCES = 3
TARGET_INTERVAL_DAYS = 30
INTERVAL_TOLERANCE = 4


def expense_lines(ledger: DataFrame) -> DataFrame:
    """Spending lines with their grouping key ``desc_norm`` and account-order key ``ord``."""
    return (
        expenses_only(ledger)
        .withColumn("desc_norm", normalize_description(F.col("description")))
        .withColumn("ord", account_order())
    )


def payment_gaps(expenses: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Add ``gap_days`` to :func:`expense_lines` rows.

    The input is used twice (per-day table and the rows it is joined back
    to); store it first when it comes from an expensive plan.
    """
    g = [*as_list(keys), "desc_norm"]
    days = (
        expenses.where(F.col("date").isNotNull())
        .groupBy(*g, "date")
        .agg(F.min("ord").alias("first_ord"))
    )
    days = days.withColumn("prev_date", F.lag("date").over(Window.partitionBy(*g).orderBy("date")))
    joined = expenses.join(days, [*g, "date"], "left")
    gap = (
        F.when(F.col("date").isNull(), F.lit(None))
        .when(F.col("ord") == F.col("first_ord"), F.datediff("date", "prev_date"))
        .otherwise(F.lit(0))
    )
    return joined.withColumn("gap_days", gap.cast("int")).drop("first_ord", "prev_date")


def payment_intervals(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Spending lines with ``desc_norm`` and ``gap_days`` to the previous dated
    payment of the same (keys, desc_norm) in account order.

    The first dated payment and undated ones get NULL; same-day payments 0.
    Output keeps the ledger columns plus ``desc_norm``, ``ord`` and ``gap_days``.
    """
    return payment_gaps(expense_lines(ledger), keys)


def recurring_groups(
    expenses: DataFrame,
    keys: Sequence[str] = ACCOUNT,
    min_occurrences: int = MIN_OCCURRENCES,
    target_interval_days: float = TARGET_INTERVAL_DAYS,
    interval_tolerance: float = INTERVAL_TOLERANCE,
    count_accounts: bool = False,
) -> DataFrame:
    """Series statistics per (keys, desc_norm) of :func:`expense_lines`, kept when
    the group qualifies.

    Qualifies: at least ``min_occurrences`` payments (undated ones count), at
    least one gap, and a mean gap within the target +/- tolerance, inclusive.
    Only the mean is tested.

    One aggregate, without ordering the payments: gaps add up to the time from
    first to last date, there is one less than dated payments, and only those
    between different days have a square.  The days of a group are bounded by the
    calendar.
    """
    g = [*as_list(keys), "desc_norm"]
    aggs = [
        F.count(F.lit(1)).alias("n_payments"),
        exact_mean(F.col("amount")).alias("avg_amount"),
        F.stddev_pop(F.col("amount").cast("double")).alias("std_amount"),
        (F.count("date") - 1).alias("n_gaps"),
        F.array_sort(F.collect_set("date")).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("description", "ord").alias("example_description"),
        F.mode("category", True).alias("category"),
    ]
    if count_accounts:
        aggs.append(F.count_distinct("account_id").alias("accounts"))
    lo = target_interval_days - interval_tolerance
    hi = target_interval_days + interval_tolerance
    total = F.datediff("last_date", "first_date").cast("long")
    following = F.slice("days", F.lit(2), F.size("days"))
    # The last day has no following one, so its square is NULL and left out.
    squares = F.transform(F.arrays_zip(F.col("days").alias("d"), following.alias("e")), lambda x: F.pow(F.datediff(x["e"], x["d"]), F.lit(2)).cast("long"))
    sum_squares = F.aggregate(squares, F.lit(0).cast("long"), lambda held, s: held + F.coalesce(s, F.lit(0)))
    n = F.col("n_gaps")
    stats = expenses.groupBy(*g).agg(*aggs).where((F.col("n_payments") >= min_occurrences) & (n >= 1))
    stats = stats.withColumn("mean_interval_days", total / n).where(F.col("mean_interval_days").between(lo, hi))
    stats = stats.withColumn("std_interval_days", F.sqrt((n * sum_squares - total * total).cast("double")) / n)
    cols = [
        *g, "example_description", "category", "n_payments", "avg_amount", "std_amount",
        "mean_interval_days", "std_interval_days", "first_date", "last_date",
    ] + (["accounts"] if count_accounts else [])
    return stats.select(*cols)


def find_recurring(ledger: DataFrame, keys: Sequence[str] = ACCOUNT, **params) -> DataFrame:
    """Recurring payments (subscriptions, rent, bills) per group and description key."""
    return recurring_groups(expense_lines(ledger), keys, **params)


def upcoming_payments(ledger: DataFrame, keys: Sequence[str] = ACCOUNT, **params) -> DataFrame:
    """When each recurring payment is next due, and which ones have stopped.

    ``next_date`` is the last payment plus the mean gap in whole days (halves
    up); ``as_of`` the group's latest ledger date, income included.  A payment is
    ``stopped`` once it is overdue by more than the tolerance of the gaps.
    """
    k = as_list(keys)
    tolerance = params.get("interval_tolerance", INTERVAL_TOLERANCE)
    latest = ledger.groupBy(*k).agg(F.max("date").alias("as_of"))
    series = find_recurring(ledger, keys, **params)
    due = (series.join(latest, k) if k else series.crossJoin(latest)).withColumn(
        "next_date", F.date_add("last_date", F.floor(F.col("mean_interval_days") + 0.5).cast("int"))
    )
    days_left = F.datediff("next_date", "as_of")
    return due.select(
        *k, "desc_norm", "example_description", "category", "last_date", "as_of", "next_date",
        F.col("avg_amount").alias("amount"), days_left.alias("days_left"), (days_left < -tolerance).alias("stopped"),
    )


def recurring_details(expenses: DataFrame, series: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """The individual payments of each detected series (undated ones included)."""
    g = [*as_list(keys), "desc_norm"]
    return expenses.join(series.select(*g), g, "left_semi")


def top_recurring(series: DataFrame, keys: Sequence[str] = ACCOUNT, n: int = 20) -> DataFrame:
    """Series ranked by payments, then latest payment, then desc_norm; ranks 1..n."""
    k = as_list(keys)
    w = Window.partitionBy(*k).orderBy(
        F.col("n_payments").desc(), F.col("last_date").desc(), F.col("desc_norm").asc()
    )
    return series.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def recurring_commitment(series: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Per group: number of recurring series, their summed typical amount, last payment."""
    k = as_list(keys)
    return series.groupBy(*k).agg(
        F.count(F.lit(1)).alias("n_series"),
        F.sum("avg_amount").alias("monthly_total"),
        F.max("last_date").alias("last_payment"),
    )


def top_expenses(ledger: DataFrame, n: int = 10, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """The ``n`` most negative amounts per group; ties in account order.

    With ``keys`` set the row-number filter becomes a per-task top-n before
    the shuffle (``WindowGroupLimit``); with ``keys=()`` a global
    ``TakeOrderedAndProject``.  Either way only ``n`` rows per task move.
    """
    k = as_list(keys)
    e = ledger.where(F.col("amount") < 0)
    order = [F.col("amount").asc(), account_order().asc()]
    if not k:
        ranked = e.orderBy(*order).limit(n)
        return ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*k).orderBy(*order)
    return e.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def ledger_listing(ledger: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Ascending and descending date positions of every line within its group.

    asc_pos: by date, undated last, ties in account order.  desc_pos: by date
    descending, undated still last, ties in reverse account order.

    The lines are dealt out in sorted ranges and numbered within their range; the
    counts of the ranges before it give the rest.  So a large group, dated or not,
    is spread over as many tasks as its size needs.  The ranges are stored first,
    as their borders are drawn from a sample and could move if computed again.
    """
    k = as_list(keys)
    ordered = ledger.select(*k, "file_name", "line_no", "date").withColumn("ord", account_order())
    ranges = ordered.repartitionByRange(*k, "ord").withColumn("part", F.spark_partition_id())
    rows = cut_lineage(ranges, ledger.sparkSession, "listing_ranges")
    group = Window.partitionBy(*k)
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*k, "part").agg(F.count(F.lit(1)).alias("n"), F.count("date").alias("dated")).select(
        *[F.col(c).alias(f"_{c}") for c in k],
        F.col("part").alias("_part"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
        F.sum("n").over(group).alias("n_total"),
        F.sum("dated").over(group).alias("n_dated"),
    )
    same = F.col("part") == F.col("_part")
    for c in k:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    within = F.row_number().over(Window.partitionBy(*k, "part").orderBy("ord"))
    asc_pos = F.col("offset") + F.col("within")
    last = F.when(F.col("date").isNotNull(), F.col("n_dated")).otherwise(F.col("n_total") + F.col("n_dated"))
    return rows.withColumn("within", within).join(counts, same).select(
        "file_name", "line_no", *k, "date", asc_pos.cast("bigint").alias("asc_pos"), (last + 1 - asc_pos).cast("bigint").alias("desc_pos")
    )


def approx_distinct_descriptions(expenses: DataFrame, keys: Sequence[str] = ACCOUNT, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct desc_norm per group and month (HyperLogLog++ sketch).

    A sketch is far larger than the few lines of most groups.  So each text is
    sent once to its group's task, and no sketch is.  The smallest text is asked
    for because Spark then goes through sorted groups and holds one sketch at a
    time; it is null only for groups without any text.
    """
    k = [*as_list(keys), "month"]
    texts = expenses.where(F.col("date").isNotNull()).select(*as_list(keys), F.trunc("date", "MM").alias("month"), "desc_norm").distinct()
    counts = texts.repartition(*k).groupBy(*k).agg(F.approx_count_distinct("desc_norm", rsd).alias("n"), F.min("desc_norm").alias("least"))
    return counts.select(*k, F.coalesce(F.when(F.col("least").isNotNull(), F.col("n")), F.lit(0)).alias("distinct_desc"))
