"""Category rule documents and manual overrides as small Spark tables."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.session import cut_lineage

RULES_MAP_TYPE = "map<string,array<string>>"


def rules_table(rule_documents: DataFrame) -> DataFrame:
    """Expand JSON rule documents (category -> keyword list) into rows.

    ``priority`` is the 1-based position of the category among the document's
    keys as written (later categories win), ``keyword_pos`` the 1-based position
    of the keyword in its list.  Keywords are kept exactly as written, empty
    ones and repeats included; matching decides what they mean.

    Columns: rule_set, priority, category, keyword_pos, keyword.
    """
    cats = rule_documents.select(
        "rule_set",
        F.posexplode(F.from_json("document", RULES_MAP_TYPE)).alias("cpos", "category", "keywords"),
    )
    return cats.select(
        "rule_set",
        (F.col("cpos") + 1).cast("int").alias("priority"),
        "category",
        F.posexplode("keywords").alias("kpos", "keyword"),
    ).select(
        "rule_set",
        "priority",
        "category",
        (F.col("kpos") + 1).cast("int").alias("keyword_pos"),
        "keyword",
    )


def rules_for(rule_documents: DataFrame, rule_set: str) -> DataFrame:
    """The rules_table rows of one rule set."""
    return rules_table(rule_documents.where(F.col("rule_set") == rule_set))


def overrides_table(manual_overrides: DataFrame) -> DataFrame:
    """Manual overrides in precedence order: rows with both fields present.

    ``priority`` is the file line number; a larger one wins when several
    overrides match.  Values are unchanged: blank and padded entries are only
    skipped (after trimming) when matching.

    Columns: priority, substring, category.
    """
    return manual_overrides.where(
        F.col("substring").isNotNull() & F.col("category").isNotNull()
    ).select(
        F.col("line_no").cast("bigint").alias("priority"),
        "substring",
        "category",
    )


def read_rules_file(spark: SparkSession, path: str) -> DataFrame:
    """A JSON rules file (category -> keyword list) as a one-row rule document."""
    document = spark.read.text(path, wholetext=True)
    return document.select(F.lit("file").alias("rule_set"), F.col("value").alias("document"))


def read_overrides_file(spark: SparkSession, path: str) -> DataFrame:
    """The lines of an overrides CSV with ``substring`` and ``category`` columns.

    No rows when the file is missing, unreadable or lacks a column; to find that
    out it is read here, once, and stored.  A single task reads the file, so its
    row ids follow the order of the lines.
    """
    try:
        rows = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8")
        return cut_lineage(rows.select(F.monotonically_increasing_id().alias("line_no"), "substring", "category"), spark, "overrides_file")
    except (PySparkException, Py4JJavaError):
        return spark.createDataFrame([], "line_no bigint, substring string, category string")
