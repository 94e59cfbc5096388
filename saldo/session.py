"""Session helpers: shared output folders and table loading."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and result tables below it so that every executor
    can read them back after a failure.  The value is taken from the running
    context (``SparkContext.setCheckpointDir`` or the ``spark.checkpoint.dir``
    setting); there is no machine-local fallback.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that write tables"
        )
    return found.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/saldo/{job}/{uuid.uuid4().hex}"


#: Folders that cut_lineage wrote in this process and nobody has dropped yet.
_intermediates: list[str] = []


def cut_lineage(df: DataFrame, spark: SparkSession, job: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Used where one intermediate result feeds several outputs: the written copy
    survives executor loss and is computed once, unlike a cached plan.  The
    table keeps its schema even without rows.  ``drop_intermediates`` deletes
    the copies once the results that read them are stored.
    """
    path = new_output_dir(spark, job)
    writer = df.write if compression is None else df.write.option("compression", compression)
    writer.parquet(path)
    _intermediates.append(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_intermediates(spark: SparkSession) -> int:
    """Delete the intermediate tables that this process has written so far and
    return their number.  Call it after storing the results that read them."""
    dropped = 0
    while _intermediates:
        path = spark._jvm.org.apache.hadoop.fs.Path(_intermediates.pop())
        dropped += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return dropped


def _path_in_store(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def result_dir(spark: SparkSession, job: str, data_dir: str, tables: Sequence[str]) -> str:
    """Where the kept result of ``job`` over ``tables`` of a data folder lies.

    The name is a digest of the tables' files, so changed inputs get a result of
    their own and an old one is never taken for theirs.
    """
    seen = []
    for table in tables:
        for file in sorted(read_table(spark, data_dir, table).inputFiles()):
            path, store = _path_in_store(spark, file)
            status = store.getFileStatus(path)
            seen.append((file, status.getLen(), status.getModificationTime()))
    return f"{shared_dir(spark)}/saldo/kept/{job}_{hashlib.sha256(repr(seen).encode()).hexdigest()[:32]}"


def exists(spark: SparkSession, path: str) -> bool:
    found, store = _path_in_store(spark, path)
    return store.exists(found)


def keep_result(spark: SparkSession, written: str, path: str) -> None:
    """Move a completely written folder to ``path``, unless another run was first.
    A run that is cut off before leaves nothing there."""
    source, (target, store) = _path_in_store(spark, written)[0], _path_in_store(spark, path)
    store.mkdirs(target.getParent())
    if not store.exists(target):
        store.rename(source, target)
