"""Web-archive revisits: giving "not modified" records their content back.

A crawler that is told "304 Not Modified" stores a revisit record without a
body.  Each one is matched, by canonical URL, with the latest earlier full
response; if its validators agree, it takes over that response's body and
headers, updated by the headers that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 answer that replace those of the stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """URL without what doesn't change the page: scheme, user, ``www.``, default
    port, fragment, trailing slash, tracking parameters and their order."""
    bare = F.regexp_replace(F.trim(url), r"#.*$|^[A-Za-z][A-Za-z0-9+.-]*://([^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    asked = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(asked, lambda p: (p != "") & ~p.rlike(r"^(utm_[a-z]+|gclid|fbclid)=")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _latest_responses(captures: DataFrame) -> DataFrame:
    """(record_id, source) for every revisit that has an earlier full response.

    A much captured URL may hold a large share of all rows, so nothing is sorted
    by URL alone: order is found within each URL and day, and what a day leaves
    behind is carried on as one row.
    """
    rows = captures.where("url is not null and fetched_at is not null").select(
        F.xxhash64(canonical_url(F.col("url"))).alias("page"),
        F.to_date("fetched_at").alias("day"),
        "fetched_at",
        "record_id",
        F.when(F.col("kind") == "response", F.struct("fetched_at", "record_id")).alias("full"),
    )
    days = rows.groupBy("page", "day").agg(F.max("full").alias("newest"))
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("carried", F.max("newest").over(before)).select("page", "day", "carried")
    so_far = Window.partitionBy("page", "day").orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    today = rows.withColumn("today", F.max(F.when(F.col("full").isNotNull(), F.col("full"))).over(so_far)).where("full is null")
    return today.join(carried, ["page", "day"]).select("record_id", F.coalesce("today", "carried")["record_id"].alias("source")).where("source is not null")


def resolve(captures: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, fetched_at, outcome, source, headers, body.

    ``captures`` holds record_id (unique), url, fetched_at, kind (``response`` or
    ``revisit``), headers (map with lower-case names) and body.  ``source`` is
    the latest full response of the same page up to the revisit's time.
    ``outcome`` is ``resolved``, ``changed`` if an entity tag, or without one the
    modification date, contradicts that response, or ``missing`` if there is no
    such response (null urls and times included); only resolved rows have a
    body.  Other columns are ignored.
    """
    revisits = captures.where("kind = 'revisit'").select("record_id", "url", "fetched_at", F.col("headers").alias("new"))
    responses = captures.where("kind = 'response'").select(F.col("record_id").alias("source"), F.col("headers").alias("old"), "body")
    linked = revisits.join(_latest_responses(captures), "record_id", "left").join(responses, "source", "left")

    def tag(headers: str) -> Column:
        return F.regexp_replace(F.element_at(headers, "etag"), "^W/", "")

    same = F.coalesce(tag("new") == tag("old"), F.element_at("new", "last-modified") == F.element_at("old", "last-modified"), F.lit(True))
    outcome = F.when(F.col("source").isNull(), "missing").when(same, "resolved").otherwise("changed")
    none = F.create_map().cast("map<string,string>")
    update = F.map_filter(F.coalesce("new", none), lambda name, _: name.isin(*PERMITTED))
    kept = F.map_filter(F.coalesce("old", none), lambda name, _: ~F.array_contains(F.map_keys(update), name))
    done = F.col("outcome") == "resolved"
    return linked.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "fetched_at",
        "outcome",
        "source",
        F.when(done, F.map_concat(kept, update)).alias("headers"),
        F.when(done, F.col("body")).alias("body"),
    )
