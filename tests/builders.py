"""Small statement-line tables built inside tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = (
    "file_name string, line_no int, account_id bigint, loaded_at timestamp, data_transakcji string, "
    "data_ksiegowania string, dane_kontrahenta string, tytul string, szczegoly string, "
    "kwota_transakcji string, saldo_po_transakcji string, waluta string"
)

LOADED = dt.datetime(2024, 6, 1, 12, 0)


def lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Statement lines from dicts; unspecified fields are NULL, file and line
    numbers are filled in when absent."""
    out = []
    for i, r in enumerate(rows):
        out.append(
            (
                r.get("file_name", f"nbk/acct_{r.get('account_id', 1)}/2024-01.csv"),
                r.get("line_no", i + 2),
                r.get("account_id", 1),
                r.get("loaded_at", LOADED),
                r.get("date"),
                r.get("posting"),
                r.get("counterparty"),
                r.get("title"),
                r.get("details"),
                r.get("amount"),
                r.get("balance"),
                r.get("currency", "PLN"),
            )
        )
    return spark.createDataFrame(out, LINE_SCHEMA)


def rule_docs(spark: SparkSession, docs: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(
        [(k, LOADED, v) for k, v in docs.items()], "rule_set string, published_at timestamp, document string"
    )


def overrides(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "line_no bigint, substring string, category string")
