"""Load hygiene and table maintenance for statement lines and overrides.

* ``dedupe_statement_lines``: drop repeated deliveries and re-downloaded files.
* ``validate_lines``: per-file counts of unparseable fields, and the lines to
  quarantine with their reasons.
* ``merge_overrides``: fold a batch of category edits into the override list.
* ``merge_ledger``: upsert newly typed lines into an existing ledger by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.parsing import parse_amount, parse_date, strip_space
from saldo.operators.ledger import LINE_KEY

RAW_TEXT_COLUMNS = (
    "data_transakcji",
    "data_ksiegowania",
    "dane_kontrahenta",
    "tytul",
    "szczegoly",
    "kwota_transakcji",
    "saldo_po_transakcji",
    "waluta",
)


def dedupe_statement_lines(lines: DataFrame) -> DataFrame:
    """Keep the first load of every line.

    Two rows are the same line when account, line number and all eight raw
    texts are equal (NULLs equal).  Of each group the row with the earliest
    ``loaded_at`` (ties: smaller file name) is kept.  One aggregate with
    ``min_by``: partial aggregation keeps one candidate per task and group.
    """
    group = ["account_id", "line_no", *RAW_TEXT_COLUMNS]
    pick = F.min(F.struct("loaded_at", "file_name")).alias("first")
    return lines.groupBy(*group).agg(pick).select(
        F.col("first.file_name").alias("file_name"),
        "line_no",
        "account_id",
        F.col("first.loaded_at").alias("loaded_at"),
        *RAW_TEXT_COLUMNS,
    )


def line_checks(lines: DataFrame) -> DataFrame:
    """Distinct lines with flags for a bad date, amount or balance."""
    one = lines.dropDuplicates(list(LINE_KEY))
    bal = F.col("saldo_po_transakcji")
    return one.select(
        "file_name",
        "line_no",
        "account_id",
        parse_date(F.col("data_transakcji")).isNull().alias("bad_date"),
        parse_amount(F.col("kwota_transakcji")).isNull().alias("bad_amount"),
        (bal.isNotNull() & (strip_space(bal) != "") & parse_amount(bal).isNull()).alias("bad_balance"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """One row per file: lines and counts of bad dates, amounts, balances and quarantined lines."""
    checks = line_checks(lines)

    def n(c):
        return F.count(F.when(c, 1))

    return checks.groupBy("file_name").agg(
        F.first("account_id").alias("account_id"),
        F.count(F.lit(1)).alias("lines"),
        n(F.col("bad_date")).alias("bad_date"),
        n(F.col("bad_amount")).alias("bad_amount"),
        n(F.col("bad_balance")).alias("bad_balance"),
        n(F.col("bad_date") | F.col("bad_amount")).alias("quarantined"),
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines with a bad date or amount, with the list of reasons."""
    checks = line_checks(lines)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("bad_date"), F.lit("bad_date")),
            F.when(F.col("bad_amount"), F.lit("bad_amount")),
            F.when(F.col("bad_balance"), F.lit("bad_balance")),
        )
    )
    return checks.where(F.col("bad_date") | F.col("bad_amount")).select(
        "file_name", "line_no", "account_id", reasons.alias("reasons")
    )


def merge_overrides(overrides: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply category edits in (edited_at, edit_id) order to an overrides table.

    An edit whose substring equals (exactly) existing substrings sets their
    category and keeps their priority; otherwise it appends a row with the next
    priority.  Equivalent set form: per substring the last edit wins; existing
    substrings are updated in place; new substrings are appended in the order
    of their first edit.
    """
    ordered = Window.partitionBy("substring").orderBy("edited_at", "edit_id")
    per_sub = edits.select(
        "substring",
        "category",
        "edited_at",
        "edit_id",
        F.row_number().over(ordered.orderBy(F.col("edited_at").desc(), F.col("edit_id").desc())).alias("from_last"),
        F.min(F.struct("edited_at", "edit_id")).over(Window.partitionBy("substring")).alias("first_edit"),
    ).where(F.col("from_last") == 1)
    existing = overrides.select("substring").distinct().withColumn("known", F.lit(True))
    flagged = per_sub.join(existing, "substring", "left")
    updates = flagged.where(F.col("known")).select("substring", F.col("category").alias("new_category"))
    top = overrides.agg(F.max("priority")).first()[0] or 0
    # Edit batches come from the category editor; numbering the new
    # substrings is the one step that needs a single ordered pass.
    appended = (
        flagged.where(F.col("known").isNull())
        .select(
            (F.lit(top) + F.row_number().over(Window.orderBy("first_edit"))).cast("bigint").alias("priority"),
            "substring",
            "category",
        )
    )
    updated = overrides.join(updates, "substring", "left").select(
        "priority", "substring", F.coalesce("new_category", "category").alias("category")
    )
    return updated.unionByName(appended)


def merge_ledger(existing: DataFrame, incoming: DataFrame, key=LINE_KEY) -> DataFrame:
    """Upsert: incoming rows replace existing rows of the same key, new keys are added.

    Expressed as an anti join plus a union so that re-running the merge with
    the same input yields the same table.
    """
    keep = existing.join(incoming.select(*key), list(key), "left_anti")
    return keep.unionByName(incoming.select(*existing.columns))
