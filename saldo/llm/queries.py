"""Corpus jobs ``(spark, data_dir) -> DataFrame`` over the tables of a folder.

Each applies one operator to its whole table with the parameters used in
production.  Texts, ids and files that an operator gives are reduced here to
counts and digests, so that results stay small and can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import (
    alignment,
    collision_search,
    global_encoding,
    packing,
    personal_data,
    quality,
    simhash,
    spelling,
    spot_signatures,
    token_counts,
    vector_search,
)
from saldo.llm.pretokens import tokenizer_file
from saldo.session import read_table


def spot_signature_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of a half-changed copy, and how alike
    they are: the copy's last half is the beginning of the next document."""
    spots = spot_signatures
    docs = spots.with_next(read_table(spark, data_dir, "documents"), {"signatures": spots.signatures(F.col("text"))})
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    docs = docs.withColumn("edited", edited).withColumn("edited_signatures", spots.signatures(F.col("edited")))
    return docs.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        spots.fingerprint(F.col("signatures")).alias("fingerprint"),
        spots.fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        spots.likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        spots.likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(spark, read_table(spark, data_dir, "documents"), shingle=4, max_distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def corpus_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = global_encoding.encode(spark, read_table(spark, data_dir, "documents"), ranks, decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = vector_search.integer_vectors(read_table(spark, data_dir, "embeddings"))
    return vector_search.top_k(spark, vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good text, and whether it is accepted."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit(spark, docs)
    scored = docs.select("doc_id", model.column("text").alias("quality"))
    return scored.withColumn("accepted", F.col("quality") >= quality.ACCEPT)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of personal data in every document."""
    found = personal_data.find_spans(spark, read_table(spark, data_dir, "documents"))
    exact = F.filter("found", lambda s: s["exact"])
    kinds = F.transform(exact, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.span_text(exact), 256).alias("base_sha256"),
        personal_data.span_text(personal_data.accepted("found", personal_data.train(found))).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces packed into sequences of at most 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json"), capacity=2048)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 512 tokens."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer correspond in every document."""
    docs = read_table(spark, data_dir, "documents")
    return alignment.align_documents(spark, docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual form of every frequent word of the documents, after one in 97 pairs of
    document and word has lost a letter."""
    docs = read_table(spark, data_dir, "documents")
    return spelling.variants(spark, spelling.word_counts(docs, typo_every=97))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one among all others."""
    vectors = collision_search.usable_vectors(read_table(spark, data_dir, "embeddings"))
    return collision_search.nearest(spark, vectors, vectors.where("vec_id % 100 = 0"), k=10)
