"""Reports across all accounts of a customer: own transfers, cash flow, wealth.

``lines`` are typed statement lines of current and savings accounts; ``holders``
is the list of who holds which account (account_id, customer_id, currency).
Lines are aggregated per account and month before they meet that list, so a very
busy account joins as a few rows.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.calendar import month_start
from saldo.operators.frames import cond_sum, money_sum
from saldo.operators.ledger import account_order, file_position
from saldo.operators.reports import currency_code

HOLDER = ("customer_id", "currency")
#: Days that money may take from one account to the other.
TRANSFER_DAYS = 3

_PAIR_SCHEMA = (
    "customer_id bigint, currency string, cents bigint, out_file string, out_line int, out_account bigint, "
    "out_day int, in_file string, in_line int, in_account bigint, in_day int"
)


def _pair_sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pair debits with credits in rows sorted by customer, currency, size and day.

    Holds only the lines of one size within ``TRANSFER_DAYS`` of each other: a
    debit is settled as soon as a later day shows that all its credits were seen.
    """
    group, debits, credits, pairs = None, deque(), deque(), []

    def settle(before: float) -> None:
        while debits and debits[0].day < before:
            out = debits.popleft()
            while credits and credits[0].day < out.day:
                credits.popleft()
            for i, into in enumerate(credits):
                if into.day > out.day + TRANSFER_DAYS:
                    break
                if into.account_id != out.account_id:
                    del credits[i]
                    pairs.append((*group, out.file_name, out.line_no, out.account_id, out.day,
                                  into.file_name, into.line_no, into.account_id, into.day))
                    break

    for batch in batches:
        for row in batch.itertuples(index=False):
            key = (row.customer_id, row.currency, row.cents)
            if key != group:
                settle(float("inf"))
                credits.clear()
                group = key
            settle(row.day - TRANSFER_DAYS)
            (debits if row.is_debit else credits).append(row)
        yield pd.DataFrame(pairs, columns=[c.split()[0] for c in _PAIR_SCHEMA.split(", ")])
        pairs.clear()
    settle(float("inf"))
    yield pd.DataFrame(pairs, columns=[c.split()[0] for c in _PAIR_SCHEMA.split(", ")])


def own_transfers(lines: DataFrame, holders: DataFrame) -> DataFrame:
    """Both sides of transfers between two accounts of one customer and currency.

    Debits, by date, file and line, each take the first credit of the same size,
    0 to ``TRANSFER_DAYS`` days later on another account, that is still free.
    Lines without a possible other side are dropped before Python sees any.
    """
    size = [*HOLDER, "cents"]
    sides = lines.where(F.col("date").isNotNull() & (F.col("amount") != 0)).join(holders.select("account_id", *HOLDER), "account_id").select(
        *size[:2],
        (F.abs("amount") * 100).cast("bigint").alias("cents"),
        F.unix_date("date").alias("day"),
        "file_name",
        "line_no",
        "account_id",
        (F.col("amount") < 0).alias("is_debit"),
    ).where(F.col("customer_id").isNotNull() & F.col("currency").isNotNull())
    by_day = Window.partitionBy(*size).orderBy("day")
    credits_after = F.count(F.when(~F.col("is_debit"), 1)).over(by_day.rangeBetween(0, TRANSFER_DAYS))
    debits_before = F.count(F.when(F.col("is_debit"), 1)).over(by_day.rangeBetween(-TRANSFER_DAYS, 0))
    possible = sides.withColumn("others", F.when(F.col("is_debit"), credits_after).otherwise(debits_before)).where("others > 0").drop("others")
    pairs = possible.sortWithinPartitions(*size, "day", "file_name", "line_no").mapInPandas(_pair_sides, _PAIR_SCHEMA)
    return pairs.select(
        *HOLDER,
        (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("amount"),
        "out_file", "out_line", "out_account", F.date_from_unix_date("out_day").alias("out_date"),
        "in_file", "in_line", "in_account", F.date_from_unix_date("in_day").alias("in_date"),
    )


def customer_cashflow(lines: DataFrame, pairs: DataFrame, holders: DataFrame) -> DataFrame:
    """Monthly income, expense and net per customer and currency without the
    ``pairs`` of own_transfers, whose sums stand apart as own_in and own_out.
    Lines of accounts that nobody is listed for share a group without a customer."""
    amount = F.col("amount")
    per_account = lines.where(F.col("date").isNotNull()).groupBy("account_id", month_start(F.col("date")).alias("month")).agg(
        cond_sum(amount > 0, amount).alias("paid_in"), cond_sum(amount < 0, amount).alias("paid_out")
    )
    none = F.lit(0).cast("decimal(28,2)")
    totals = per_account.join(holders.select("account_id", *HOLDER), "account_id", "left").select(
        *HOLDER, "month", "paid_in", "paid_out", none.alias("own_in"), none.alias("own_out")
    )
    sides = F.explode(F.array(
        F.struct(month_start(F.col("in_date")).alias("month"), amount.alias("own_in"), none.alias("own_out")),
        F.struct(month_start(F.col("out_date")).alias("month"), none.alias("own_in"), (-amount).alias("own_out")),
    ))
    own = pairs.select(*HOLDER, sides.alias("side")).select(
        *HOLDER, "side.month", none.alias("paid_in"), none.alias("paid_out"), "side.own_in", "side.own_out"
    )
    sums = totals.unionByName(own).groupBy(*HOLDER, "month").agg(
        *[money_sum(F.col(c)).alias(c) for c in ("paid_in", "paid_out", "own_in", "own_out")]
    )
    income, expense = F.col("paid_in") - F.col("own_in"), F.col("paid_out") - F.col("own_out")
    return sums.select(
        *HOLDER,
        "month",
        income.cast("decimal(28,2)").alias("income"),
        expense.cast("decimal(28,2)").alias("expense"),
        (income + expense).cast("decimal(28,2)").alias("net"),
        "own_in",
        "own_out",
    )


def monthly_cashflow_account_currency(lines: DataFrame, holders: DataFrame) -> DataFrame:
    """Monthly cash flow per account in the account's own currency; lines that
    name another currency are counted and summed apart as well."""
    amount = F.col("amount")
    by_code = lines.where(F.col("date").isNotNull()).groupBy(
        "account_id", month_start(F.col("date")).alias("month"), currency_code(F.col("currency")).alias("code")
    ).agg(
        cond_sum(amount > 0, amount).alias("income"),
        cond_sum(amount < 0, amount).alias("expense"),
        F.count(F.lit(1)).alias("lines"),
    )
    other = (F.col("code") != "") & (F.col("code") != F.col("currency"))
    net = (F.col("income") + F.col("expense")).cast("decimal(28,2)")
    return by_code.join(holders.select("account_id", "currency"), "account_id", "left").groupBy("account_id", "currency", "month").agg(
        money_sum(F.col("income")).alias("income"),
        money_sum(F.col("expense")).alias("expense"),
        money_sum(net).alias("net"),
        F.coalesce(F.sum(F.when(other, F.col("lines"))), F.lit(0)).cast("bigint").alias("other_lines"),
        cond_sum(other, net).alias("other_net"),
    )


def customer_net_worth(lines: DataFrame, accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """Month-end balance of all open accounts per customer and currency, for every
    month from the first to the last known balance.

    Each account gives its changes of balance; their running sum per customer is
    the wealth.  An account leaves with its last balance in the month it closes.
    """
    month_ends = lines.where(F.col("date").isNotNull() & F.col("balance").isNotNull()).groupBy(
        "account_id", month_start(F.col("date")).alias("month")
    ).agg(F.max_by("balance", account_order()).cast("decimal(28,2)").alias("balance"))
    known = month_ends.join(accounts.select("account_id", month_start(F.col("closed_on")).alias("closed")), "account_id", "left")
    known = known.join(holders.select("account_id", *HOLDER), "account_id", "left")
    by_month = Window.partitionBy("account_id").orderBy("month")
    before, after = F.lag("balance").over(by_month), F.lead("month").over(by_month)
    is_open = F.col("closed").isNull() | (F.col("month") < F.col("closed"))
    none = F.lit(0).cast("decimal(28,2)")

    def event(month, balance, accounts, known):
        return F.struct(
            month.alias("month"), balance.cast("decimal(28,2)").alias("balance"), accounts.cast("bigint").alias("accounts"), F.lit(known).alias("known")
        )

    change = event(
        F.col("month"),
        F.when(is_open, F.col("balance") - F.coalesce("before", none)).otherwise(none),
        F.when(is_open & F.col("before").isNull(), 1).otherwise(0),
        True,
    )
    closing = F.when(
        is_open & F.col("closed").isNotNull() & (F.col("after").isNull() | (F.col("after") >= F.col("closed"))),
        event(F.col("closed"), -F.col("balance"), F.lit(-1), False),
    )
    events = known.withColumn("before", before).withColumn("after", after).select(
        *HOLDER, F.explode(F.array_compact(F.array(change, closing))).alias("event")
    ).select(*HOLDER, "event.*")
    months = events.groupBy(*HOLDER, "month").agg(
        F.sum("balance").alias("balance"), F.sum("accounts").alias("accounts"), F.max(F.when(F.col("known"), F.col("month"))).alias("known")
    )
    history = Window.partitionBy(*HOLDER).orderBy("month")
    whole = Window.partitionBy(*HOLDER)
    running = months.select(
        *HOLDER,
        "month",
        F.sum("balance").over(history).cast("decimal(28,2)").alias("balance"),
        F.sum("accounts").over(history).alias("accounts"),
        F.lead("month").over(history).alias("next"),
        F.max("known").over(whole).alias("last"),
    ).where(F.col("month") <= F.col("last"))
    until = F.when(F.col("month") == F.col("last"), F.col("month")).otherwise(F.least(F.add_months("next", -1), "last"))
    filled = running.select(*HOLDER, F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("month"), "balance", "accounts")
    return filled.withColumn("change", (F.col("balance") - F.lag("balance").over(history)).cast("decimal(28,2)"))


def reconcile_balances(lines: DataFrame) -> DataFrame:
    """Lines whose printed balance differs from the one before plus the amounts since.

    Lines are numbered and summed within their file only.  What an account's
    earlier files leave behind reaches a file's first balance through a window
    over one row per file, so no task holds all lines of a busy account.
    """
    file_key = ["account_id", "file_name"]
    in_file = Window.partitionBy(*file_key).orderBy("position")
    placed = lines.withColumn("position", file_position(F.col("file_name"), F.col("line_no")))
    # A run ends with a line that has a balance; the last run of a file may have none.
    run = F.count("balance").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    checked = F.when(F.col("balance").isNotNull(), F.struct("line_no", "date", "amount_text", "balance"))
    runs = placed.withColumn("run", run).groupBy(*file_key, "run").agg(
        F.max(checked).alias("line"),
        money_sum(F.col("amount")).alias("added"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("unread"),
    )
    sums = ("added", "lines", "unread")
    within = runs.withColumn("start", F.lag("line.balance").over(Window.partitionBy(*file_key).orderBy("run"))).where("run > 0")

    open_end = F.col("line").isNull()
    files = runs.groupBy(*file_key).agg(
        F.max(F.when(F.col("run") == 0, F.col("line"))).alias("line"),
        F.max_by("line.balance", F.when(~open_end, F.col("run"))).alias("last_balance"),
        *[F.max(F.when(F.col("run") == 0, F.col(c))).alias(c) for c in sums],
        *[F.coalesce(F.max(F.when(open_end, F.col(c))), F.lit(0)).alias(f"left_{c}") for c in sums],
    )
    earlier = Window.partitionBy("account_id").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    # Sums left over since the latest file with a balance, that file's own included.
    so_far = files.select("*", *[F.coalesce(F.sum(f"left_{c}").over(earlier), F.lit(0)).alias(f"before_{c}") for c in sums])
    base = F.when(F.col("last_balance").isNotNull(), F.struct("last_balance", *[f"before_{c}" for c in sums]))
    across = so_far.withColumn("base", F.last(base, ignorenulls=True).over(earlier)).select(
        *file_key,
        "line",
        *[(F.col(c) + F.col(f"before_{c}") - F.col(f"base.before_{c}")).alias(c) for c in sums],
        F.col("base.last_balance").alias("start"),
    )
    expected = (F.col("start") + F.col("added")).cast("decimal(28,2)")
    return within.select(across.columns).unionByName(across).where(F.col("line.balance") != expected).select(
        "file_name",
        "line.line_no",
        "account_id",
        "line.date",
        "line.amount_text",
        "line.balance",
        expected.alias("expected"),
        (F.col("line.balance") - expected).cast("decimal(28,2)").alias("difference"),
        F.col("lines").cast("bigint").alias("lines"),
        F.col("unread").cast("bigint").alias("unread"),
    )
