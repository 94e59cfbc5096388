"""Structured Streaming versions of the ledger jobs.

Statement lines arrive as files in a landing folder (one file per load).  The
stream types and categorises every line without state, and removes repeated
deliveries with a streaming ``dropDuplicates`` on ``(file_name, line_no)``.
That de-duplication has no watermark on purpose: files may load more than a
year late, so the set of seen keys is kept for good (in the state store, which
should be RocksDB at scale).

Sinks are exactly-once:

* the ledger itself goes to a Parquet file sink (append mode); its commit log
  makes restarts neither lose nor repeat rows;
* aggregates (monthly cash flow, daily closing balance) run in update mode and
  every micro-batch writes the changed groups to its own ``batch_id=N`` folder
  (overwritten if the batch is replayed).  The current value of a group is its
  row in the highest batch, so a late line revises a month or day already
  reported.

Progress (source offsets and state) lives in the checkpoint folder; re-running
the same job with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.operators.frames import cond_sum
from saldo.operators.ledger import account_order, build_ledger

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to local disk, checkpoints
    incrementally) instead of executor heap.  Must be set before a query's
    first run; an existing checkpoint keeps the provider it was created with."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def statement_stream(
    spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of statement-line Parquet files under ``source`` (a folder
    or glob), oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def ledger_stream(lines: DataFrame, rules: DataFrame, overrides: DataFrame) -> DataFrame:
    """Distinct, typed and categorised ledger rows from a stream of statement lines,
    built as in batch jobs."""
    return build_ledger(lines, rules, overrides, whole_lines=True)


def _start(df_writer, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        return df_writer.trigger(availableNow=True).start()
    return df_writer.trigger(processingTime="1 minute").start()


def start_ledger_ingest(
    ledger: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the streaming ledger to a Parquet table (exactly once)."""
    writer = (
        ledger.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


def _versioned_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def start_versioned_aggregate(
    aggregate: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a batch-versioned table."""
    writer = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_versioned_sink(table_path))
    )
    return _start(writer, available_now)


def latest_versions(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every group of a batch-versioned table: its newest row."""
    versions = spark.read.parquet(table_path)
    values = [c for c in versions.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return versions.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def monthly_cashflow_stream(ledger: DataFrame) -> DataFrame:
    """Streaming monthly income, expense and net per account (update mode)."""
    dated = ledger.where(F.col("date").isNotNull())
    amt = F.col("amount")
    return dated.groupBy("account_id", "month").agg(
        cond_sum(amt > 0, amt).alias("income"),
        cond_sum(amt < 0, amt).alias("expense"),
        (cond_sum(amt > 0, amt) + cond_sum(amt < 0, amt)).cast("decimal(28,2)").alias("net"),
    )


def daily_balance_stream(ledger: DataFrame) -> DataFrame:
    """Streaming closing balance per account and day (update mode)."""
    known = ledger.where(F.col("balance").isNotNull() & F.col("date").isNotNull())
    return known.groupBy("account_id", "date").agg(
        F.max_by(F.col("balance"), account_order()).alias("balance")
    )
