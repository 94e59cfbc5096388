"""Bank exports turned into the categorised ledger as they land in a folder.

The source is a stream of whole files (path, modified, content).  Every
micro-batch writes two folders of its own, ``files/batch_id=N`` and
``ledger/batch_id=N``, and writes them again if it is replayed after a stop, so
restarts neither lose nor double a line.

People download the same export twice.  A file is a repeat when an earlier one
(by ``modified``, then path) has the same account and the same bytes, whatever
its name.  Each batch therefore looks its files up among the digests of all
earlier ones, about 50 bytes a file; contents are read once, when they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.operators.ledger import EXPORT_LEDGER_COLUMNS, LEDGER_SCHEMA, ledger_of_exports
from saldo.sources.exports import decode_files, export_rows

FILES_SCHEMA = "path string, modified timestamp, account string, digest string, encoding string, repeat_of string, batch_id bigint"


def register_files(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """The files of one batch with their encoding (NULL: undecodable) and, for a
    repeat, ``repeat_of``: the path of the first file with that account and content.

    ``known`` are the registered files of earlier batches.  Files without an
    account number in their path are compared with each other.
    """
    key = ["account", "digest"]
    files = decode_files(arrived).select(
        "path",
        F.col("modified").cast("timestamp").alias("modified"),
        F.regexp_extract("path", "acct_([0-9]+)", 1).alias("account"),
        F.sha2("content", 256).alias("digest"),
        "encoding",
    )
    originals = known.where("repeat_of IS NULL").select(*key, F.col("path").alias("known_path"))
    first = files.groupBy(*key).agg(F.min(F.struct("modified", "path")).alias("first")).join(originals, key, "left")
    own = F.col("known_path").isNull() & (F.struct("modified", "path") == F.col("first"))
    return files.join(first, key).select(*files.columns, F.when(~own, F.coalesce("known_path", "first.path")).alias("repeat_of"))


def start_export_ingest(files: DataFrame, rules: DataFrame, overrides: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Add the files that have landed to the ledger below ``out`` and stop.

    ``files`` is a stream with path, modified and content.  Empty and undecodable
    files add no lines and stop no others; :func:`landed_files` names them.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Batch 0 has nothing before it, not even the folder.
        known = landed_files(spark, out).where(F.col("batch_id") < batch_id) if batch_id else spark.createDataFrame([], FILES_SCHEMA)
        target = f"{out}/files/batch_id={batch_id}"
        register_files(batch, known).write.mode("overwrite").parquet(target)
        repeats = spark.read.parquet(target).where("repeat_of IS NOT NULL").select("path", "modified")
        fresh = batch.withColumn("modified", F.col("modified").cast("timestamp")).join(repeats, ["path", "modified"], "left_anti")
        ledger_of_exports(export_rows(fresh.select("path", "content")), rules, overrides).write.mode("overwrite").parquet(f"{out}/ledger/batch_id={batch_id}")

    return files.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(add).start()


def landed_files(spark: SparkSession, out: str) -> DataFrame:
    """Every file that has landed, with its encoding and what it repeats."""
    return spark.read.schema(FILES_SCHEMA).parquet(f"{out}/files")


def landed_ledger(spark: SparkSession, out: str) -> DataFrame:
    """The ledger of all files that have landed so far."""
    schema = LEDGER_SCHEMA.replace("file_name", "path")
    return spark.read.schema(schema).parquet(f"{out}/ledger").select(*EXPORT_LEDGER_COLUMNS)
