"""From staged statement lines to the typed, categorised ledger.

Statement lines arrive as raw text, one row per data line of a monthly bank
export.  A line is identified by ``(file_name, line_no)``; rows equal in those
two columns are copies of one delivery, so the ledger keeps one of them.
Files downloaded again under another name keep their own lines.

The ledger build is one lazy plan: a de-duplicating aggregate (partially
aggregated before the shuffle) followed by a single projection that parses,
derives text keys and categorises inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.calendar import month_start
from saldo.functions.parsing import (
    amount_from_clean,
    clean_number_text,
    date_from_stripped,
    flow_type,
    strip_space,
)
from saldo.functions.text import build_description, extract_merchant, with_merchant
from saldo.operators.categories import apply_overrides, categorize, ledger_entries

LINE_KEY = ("file_name", "line_no")

LEDGER_COLUMNS = (
    "account_id",
    "file_name",
    "line_no",
    "date",
    "posting_date",
    "description",
    "merchant",
    "amount",
    "balance",
    "currency",
    "type",
    "year",
    "month",
    "category",
)

#: Types of the ledger's columns, for reading stored ledgers that may be empty.
LEDGER_SCHEMA = (
    "account_id bigint, file_name string, line_no int, date date, posting_date date, description string, "
    "merchant string, amount decimal(18,2), balance decimal(18,2), currency string, type string, year int, "
    "month date, category string"
)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``; repeated deliveries count once."""
    return lines.dropDuplicates(list(LINE_KEY))


def lines_of_period(lines: DataFrame, period: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The raw lines that ``period``, a filter on ``date``, ``year`` and ``month``, keeps.

    Copies of a line have the same date.  So lines of other periods can go before
    repeats are dropped and texts are parsed, and are not shuffled.
    """
    dated = lines.select(F.struct("*").alias("line"), date_from_stripped(strip_space(F.col("data_transakcji"))).alias("date"))
    return period(dated.withColumns({"year": F.year("date"), "month": month_start(F.col("date"))})).select("line.*")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Parse raw statement lines into typed ledger columns (before categories).

    Unparseable dates and amounts become NULL; such rows stay.  Cleaned texts
    are staged in a projection of their own so that every regular expression
    runs once per value.
    """
    staged = lines.select(
        F.col("account_id").cast("bigint").alias("account_id"),
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        strip_space(F.col("data_transakcji")).alias("_date_text"),
        strip_space(F.col("data_ksiegowania")).alias("_posting_text"),
        build_description(F.col("dane_kontrahenta"), F.col("tytul"), F.col("szczegoly")).alias("description"),
        clean_number_text(F.col("kwota_transakcji")).alias("_amount_text"),
        clean_number_text(F.col("saldo_po_transakcji")).alias("_balance_text"),
        F.col("waluta").alias("currency"),
    )
    typed = staged.select(
        "account_id",
        "file_name",
        "line_no",
        date_from_stripped(F.col("_date_text")).alias("date"),
        date_from_stripped(F.col("_posting_text")).alias("posting_date"),
        "description",
        amount_from_clean(F.col("_amount_text")).alias("amount"),
        amount_from_clean(F.col("_balance_text")).alias("balance"),
        "currency",
    )
    return (
        with_merchant(typed)
        .withColumn("type", flow_type(F.col("amount")))
        .withColumn("year", F.year("date"))
        .withColumn("month", month_start(F.col("date")))
    )


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Typed ledger columns for every statement line, repeats and rows with
    unparseable dates or amounts included (see :func:`typed_lines`)."""
    return typed_lines(lines)


def build_ledger(
    lines: DataFrame,
    rules: DataFrame,
    overrides: DataFrame,
    keep_rule_category: bool = False,
    whole_lines: bool = False,
) -> DataFrame:
    """The categorised ledger: distinct lines, typed, keyword rules, then overrides.

    ``rules`` is a rules_table of one rule set, ``overrides`` an overrides_table.
    With ``keep_rule_category`` the rule-only category stays as ``category_rules``.

    Repeated lines are dropped last for reports: only the few typed columns that
    a report needs are then shuffled, and filters on the category read a finished
    column.  With ``whole_lines`` they are dropped first: every column is shuffled
    either way, and parsing then runs in all tasks after the shuffle instead of
    the few that scan the files.  The rows are the same.
    """
    typed = typed_lines(distinct_lines(lines) if whole_lines else lines).withColumn("_folded", F.lower(F.col("description")))
    rule_list, override_list = ledger_entries(rules, overrides)
    ruled = categorize(typed, rules, text_col="_folded", folded=True, entries=rule_list)
    labelled = apply_overrides(ruled, overrides, text_col="_folded", folded=True, entries=override_list)
    cols = list(LEDGER_COLUMNS) + (["category_rules"] if keep_rule_category else [])
    return labelled.select(*cols) if whole_lines else distinct_lines(labelled.select(*cols))


EXPORT_LEDGER_COLUMNS = ("path", "line_no", "account_id", *LEDGER_COLUMNS[3:])


def ledger_of_exports(rows: DataFrame, rules: DataFrame, overrides: DataFrame) -> DataFrame:
    """The categorised ledger of typed export rows, which carry their file's ``path``."""
    typed = (
        rows.withColumn("merchant", extract_merchant(F.col("description")))
        .withColumn("type", flow_type(F.col("amount")))
        .withColumn("year", F.year("date"))
        .withColumn("month", month_start(F.col("date")))
    )
    return apply_overrides(categorize(typed, rules), overrides).select(*EXPORT_LEDGER_COLUMNS)


def file_position(file_name: Column, line_no: Column) -> Column:
    """Position of a line in its export in account order.

    ``rvb`` exports list the newest line first, so they read in descending
    line order; every other export ascending.
    """
    return F.when(file_name.startswith("rvb/"), -line_no).otherwise(line_no)


def _last_date() -> Column:
    """Sort value standing in for a missing date so undated rows come last."""
    return F.lit("9999-12-31").cast("date")


def account_order(
    date: str = "date", file_name: str = "file_name", line_no: str = "line_no"
) -> Column:
    """Struct that sorts lines of one account in account order.

    By date (undated last), then file name, then position in the file.
    Usable with ``min_by``/``max_by`` and as a window or sort key.
    """
    return F.struct(
        F.coalesce(F.col(date), _last_date()).alias("d"),
        F.col(file_name).alias("f"),
        file_position(F.col(file_name), F.col(line_no)).alias("p"),
    )
