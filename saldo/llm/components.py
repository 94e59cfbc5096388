"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from saldo.session import cut_lineage


def _stored(edges: DataFrame, spark: SparkSession) -> tuple[DataFrame, dict]:
    """The links (u, v), stored, with a checksum taken while they are written."""
    seen = Observation()
    checked = edges.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("hash"))
    return cut_lineage(checked, spark, "component_links"), seen.get


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v; long), where
    component is the smallest node that can be reached.

    Each pass links every node's larger neighbours to its smallest one and then
    every node's smaller neighbours to their smallest, so that paths of any
    length become stars in a number of passes that grows with the logarithm of
    the number of nodes.  Passes are stored, which keeps the plan short and
    survives lost executors.  Links to itself and repeated links are harmless;
    rows with a null are ignored.
    """
    edges = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges, now = _stored(edges, spark)
    before = None
    while now["n"] and now != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, now = _stored(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct(), spark)
    hubs = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(hubs)
