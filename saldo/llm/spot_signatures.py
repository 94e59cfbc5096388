"""SpotSigs fingerprints: chains of content words that follow common words.

Common words are spread evenly through running text and rare in headings,
menus and lists, so the words after them mark the prose of a document.  A
fingerprint is the set of these chains; two documents are as alike as their
sets overlap.  Everything here is made of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Anchors: frequent little words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au aux ce dans de des du elle en est et la le les ou par pas pour que qui sur un une "
    "als auch auf das dem den der die ein eine er es für ich ist mit nicht sie sich und von zu "
    "al como con del el ella los las no para por se su una y"
).split()
CHAIN = 2
STRETCH = 8


def signatures(text: Column) -> Column:
    """Sorted set of 32-bit hashes of the chains in ``text`` (null: empty).

    A chain is the next two content words after the text's start, after a run of
    anchors, or after eight content words without one; anchors within a chain
    are skipped.  Only a text without content words has an empty set.
    """
    anchor = "|".join(sorted(set(ANCHORS)))
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    spots = F.regexp_replace(words, rf" (?:{anchor})(?= )", "|")  # no repeated group: those recurse
    spots = F.regexp_replace(spots, rf"((?: [^ |]+){{{STRETCH}}})(?= [^ |])", "$1|")
    parts = F.filter(F.split(spots, r"\|"), lambda p: F.trim(p) != "")

    def chains(parts: Column) -> Column:
        # Every part but the first and last has a content word, so two parts hold a chain.
        following = F.slice(F.concat(F.slice(parts, F.lit(2), F.size(parts)), F.array(F.lit(""))), F.lit(1), F.size(parts))
        ahead = F.arrays_zip(parts.alias("p"), following.alias("q"))
        both = F.transform(ahead, lambda x: F.trim(F.concat(F.trim(x["p"]), F.lit(" "), F.trim(x["q"]))))
        return F.transform(both, lambda c: F.xxhash64(F.substring_index(c, " ", CHAIN)).bitwiseAND(F.lit(0xFFFFFFFF)))

    # As an argument of a lambda, the parts are computed once and not for every chain.
    return F.array_sort(F.array_distinct(F.flatten(F.transform(F.array(parts), chains))))


def fingerprint(signatures: Column) -> Column:
    """The signature set as text: eight hex digits for each member, in order."""
    return F.lower(F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1; two empty sets are alike."""
    common = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(common / (F.size(a) + F.size(b) - common))


def similar_pairs(prints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(a, b, similarity) of all pairs of distinct signature sets in column
    ``signatures`` that are at least ``threshold`` alike, a and b being hashes of
    the sets (``xxhash64(signatures)``).

    Equal sets count once, so groups of copies don't multiply.  Sets are
    partitioned by length such that similar sets lie in the same or in
    neighbouring partitions, and meet only under one of their rarest signatures:
    a set may miss no more than ``1 - threshold`` of its members.  Lengths prune
    pairs before the sets are compared.
    """
    sets = prints.where(F.size("signatures") > 0).select(F.xxhash64("signatures").alias("id"), "signatures").dropDuplicates(["id"])
    members = sets.select("id", F.size("signatures").alias("n"), F.explode("signatures").alias("s"))
    uses = members.groupBy("s").agg(F.count("*").alias("uses"))
    ranked = members.join(uses, "s").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("uses", "s"))).alias("rare"))
    prefix = F.expr(f"n - ceil({threshold} * n) + 1").cast("int")
    level = F.floor(F.log(F.col("n")) / F.log(F.lit(1 / threshold)) + 1e-9).cast("int")
    keys = ranked.select("id", "n", level.alias("level"), F.explode(F.slice("rare", F.lit(1), prefix)).alias("k")).select("id", "n", "level", "k.s")
    left = keys.toDF("a", "n_a", "level", "s")
    right = keys.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.explode(F.array(F.col("level"), F.col("level") - 1, F.col("level") + 1)).alias("level"), "s")
    near = left.join(right, ["level", "s"]).where(f"a < b and least(n_a, n_b) >= {threshold} * greatest(n_a, n_b)").select("a", "b").distinct()
    near = near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return near.select("a", "b", likeness(F.col("set_a"), F.col("set_b")).alias("similarity")).where(F.col("similarity") >= threshold)


def with_next(docs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``docs`` (doc_id, text) with its own ``columns`` and, as ``next_...``, the
    text and ``columns`` of the document with the next higher doc_id (after the
    last: the first).

    Documents are dealt out by ranges of ids, so no task sees all of them; the
    first document of each range is also sent to the range before it.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = max(64, ((high or 0) - (low or 0)) // 500_000 + 1)  # so there are at most 500,001 ranges
    # As decimals, since two ids can lie further apart than a long can count.
    span = F.floor((F.col("doc_id").cast("decimal(20,0)") - F.lit(low or 0).cast("decimal(20,0)")) / F.lit(width).cast("decimal(20,0)")).cast("long")
    edges = docs.groupBy(span.alias("part")).agg(F.min("doc_id").alias("doc_id"))
    order = Window.orderBy("part")
    before = F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy()))
    edges = edges.select("doc_id", before.alias("before"))
    placed = docs.join(F.broadcast(edges), "doc_id", "left")
    own = F.struct(span.alias("part"), F.lit(0).alias("later"))
    also = F.struct(F.col("before").alias("part"), F.lit(1).alias("later"))
    placed = placed.withColumn("at", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, also))))
    placed = placed.select("doc_id", "text", "at.part", "at.later").repartition("part").select("*", *[c.alias(n) for n, c in columns.items()])
    following = Window.partitionBy("part").orderBy("later", "doc_id", "text")
    names = ["text", *columns]
    return placed.select("*", *[F.lead(n).over(following).alias(f"next_{n}") for n in names]).where("later = 0").drop("part", "later")
