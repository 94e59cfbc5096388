"""From raw documents to packed training sequences.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept (doc_id, text, lang, source, n_chars) and the folder of
tables, and returns a DataFrame; between steps the documents are stored in the
shared folder, so a lost executor never sends the pipeline back to its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import packing, personal_data, quality, simhash
from saldo.llm.pretokens import tokenizer_file
from saldo.session import cut_lineage


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to these documents, accepts.
    Null texts and texts under three bytes are dropped."""
    return docs.where(quality.fit(spark, docs).column("text") >= quality.ACCEPT)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every near-duplicate group: that with the smallest doc_id, and any
    one of those that share it.  Null ids come last."""
    # The row numbers are stored, as they could differ if they were computed again.
    # The documents lie in a column of their own, as theirs may have any name.
    rows = cut_lineage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), spark, "numbered_documents")
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    found = simhash.near_duplicates(spark, rows.select(key.alias("doc_id"), "doc.text"), shingle=4, max_distance=4)
    copies = found.where("doc_id.row <> component_id.row").select("doc_id.row")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    codes = personal_data.train(personal_data.find_spans(spark, docs))
    clean = docs.withColumn("text", personal_data.redacted("text", codes))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 2048 tokens."""
    return packing.pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), spark, name.replace(" ", "_"))
    return docs
