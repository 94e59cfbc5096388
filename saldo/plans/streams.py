"""Streaming jobs, started on a table that has been kept so far.

The table is put down load by load, oldest first, and the job runs after each
load on the same checkpoint.  Late lines thus revise what earlier runs stored,
and every run after the first is a restart.  New loads then only have to be put
into the same folder.  Tables and checkpoints lie below the shared folder; the
returned DataFrame is the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.plans.common import MERGE_CUTOFF, STANDARD_RULES
from saldo.session import new_output_dir, read_table
from saldo.sources.rules import overrides_table, rules_for
from saldo.streaming import export_stream as ES
from saldo.streaming import ledger_stream as LS

# Where the kept table is cut into loads.
LOAD_STARTS = (MERGE_CUTOFF, "2026-01-01 00:00:00")


def _rules(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rules = rules_for(read_table(spark, data_dir, "rule_documents"), STANDARD_RULES)
    return rules, overrides_table(read_table(spark, data_dir, "manual_overrides"))


def _run_by_load(table: DataFrame, arrival: str, out: str, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Put down the loads of ``table`` in order of ``arrival`` and run the job after each."""
    load = sum(F.when(F.col(arrival) >= at, 1).otherwise(0) for at in LOAD_STARTS)
    stream = LS.statement_stream(table.sparkSession, f"{out}/landing/*", table.schema)
    for number in range(len(LOAD_STARTS) + 1):
        table.where(load == number).write.parquet(f"{out}/landing/load_{number}")
        start(stream).awaitTermination()


def _run_ledger(spark: SparkSession, data_dir: str, job: str, start: Callable[[DataFrame, str, str], StreamingQuery]) -> str:
    """Run ``start(ledger, table, checkpoint)`` on the ledger stream; return the table's path."""
    LS.use_rocksdb_state(spark)
    out, rules = new_output_dir(spark, job), _rules(spark, data_dir)
    lines = read_table(spark, data_dir, "statement_lines")
    ledger = cache(lambda s: LS.ledger_stream(s, *rules))  # every restart runs the same plan, so rules are collected once
    _run_by_load(lines, "loaded_at", out, lambda s: start(ledger(s), f"{out}/table", f"{out}/checkpoint"))
    return f"{out}/table"


def stream_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the ledger table current from the statement-line stream."""
    return spark.read.parquet(_run_ledger(spark, data_dir, "stream_ledger", LS.start_ledger_ingest))


def stream_monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cash flow maintained from the statement-line stream."""
    table = _run_ledger(
        spark, data_dir, "stream_monthly_cashflow", lambda ledger, *paths: LS.start_versioned_aggregate(LS.monthly_cashflow_stream(ledger), *paths)
    )
    return LS.latest_versions(spark, table, ["account_id", "month"])


def stream_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closing balance maintained from the statement-line stream."""
    table = _run_ledger(
        spark, data_dir, "stream_daily_balance", lambda ledger, *paths: LS.start_versioned_aggregate(LS.daily_balance_stream(ledger), *paths)
    )
    return LS.latest_versions(spark, table, ["account_id", "date"])


def stream_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The categorised ledger of bank exports as they land; repeated downloads count once."""
    out, rules = new_output_dir(spark, "stream_exports"), _rules(spark, data_dir)
    files = read_table(spark, data_dir, "export_files").select("path", "modified", "content")
    _run_by_load(files, "modified", out, lambda s: ES.start_export_ingest(s, *rules, f"{out}/table", f"{out}/checkpoint"))
    return ES.landed_ledger(spark, f"{out}/table")
