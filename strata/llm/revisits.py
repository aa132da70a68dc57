"""Resolving not-modified captures of a web archive.

A revisit record says that a page had not changed since an earlier capture
and stores no body. Each revisit is joined, as of its time, to the latest
earlier full response for the same canonical URL. Captures are dealt by URL
and slice of time; only the last response of each slice is carried forward,
so a URL captured without end is still shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a not-modified answer may renew on the stored response.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
# Query parameters that name a visitor or a campaign, not a page.
TRACKING = r"^(utm_\w+|ref|fbclid|gclid|sessionid)(=|$)"


def canonical_url(url: Column) -> Column:
    """One spelling of a URL: no scheme, ``www.``, default port, fragment,
    final slash or tracking parameter; lower-case host; sorted parameters."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"(?i)^https?://(www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    given = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    kept = F.array_join(F.array_sort(F.filter(given, lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def _tag(etag: Column) -> Column:
    """An entity tag for weak comparison."""
    return F.regexp_replace(etag, "^W/", "")


def resolve(records: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """Every revisit with the response it repeats.

    ``records`` has ``record_id`` (long), ``url``, ``at`` (timestamp),
    ``kind`` (``response`` or ``revisit``) and ``headers`` (map, lower-case
    names). Returns ``revisit_id``, ``url_key``, ``at``, ``response_id``,
    ``status`` and ``headers``.

    ``status`` is ``resolved`` when the entity tags agree, or, if either
    lacks one, the ``last-modified`` dates; ``changed`` when they differ;
    ``unverified`` when the two share no validator; ``no_response`` without an
    earlier response. Only a resolved revisit has a ``response_id``; its
    headers are the response's, renewed by those of ``RENEWED`` that the
    revisit carries. Others keep their own.

    A response at the very time of a revisit is not earlier. Of responses at
    one time the greatest id counts. Revisits without URL or time have
    ``no_response``. Repeated rows are resolved each. An empty table gives no
    rows.
    """
    capture = F.struct("at", "record_id", "headers")
    rows = records.select("record_id", canonical_url(F.col("url")).alias("url_key"), "at", "kind", "headers")
    lost = F.col("url_key").isNull() | F.col("at").isNull()
    timed = rows.where(~lost).withColumn("slice", F.floor(F.unix_timestamp("at") / slice_seconds))
    full = F.when(F.col("kind") == "response", capture)

    # Revisits sort before responses of the same time, which they must not see.
    in_slice = Window.partitionBy("url_key", "slice").orderBy("at", F.col("kind") == "response", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = timed.withColumn("near", F.last(full, ignorenulls=True).over(in_slice)).where("kind = 'revisit'")
    slices = timed.groupBy("url_key", "slice").agg(F.max_by(full, F.when(full.isNotNull(), F.struct("at", "record_id"))).alias("last"))
    before = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("url_key", "slice", F.last("last", ignorenulls=True).over(before).alias("far")).where("far is not null")
    found = seen.join(carried, ["url_key", "slice"], "left").withColumn("response", F.coalesce("near", "far")).drop("near", "far", "slice")
    missing = rows.where(lost & (F.col("kind") == "revisit")).withColumn("response", F.lit(None).cast(found.schema["response"].dataType))

    own, old = F.col("headers"), F.col("response.headers")
    tags, dates = _tag(own["etag"]) == _tag(old["etag"]), own["last-modified"] == old["last-modified"]
    agree = F.coalesce(tags, dates)
    status = F.when(F.col("response").isNull(), "no_response").when(agree.isNull(), "unverified").when(agree, "resolved").otherwise("changed")
    renewed = F.map_filter(own, lambda name, _: name.isin(*RENEWED))
    merged = F.map_concat(F.map_filter(old, lambda name, _: ~F.coalesce(F.map_contains_key(renewed, name), F.lit(False))), renewed)
    out = found.unionByName(missing).withColumn("status", status)
    resolved = F.col("status") == "resolved"
    return out.select(
        F.col("record_id").alias("revisit_id"), "url_key", "at", F.when(resolved, F.col("response.record_id")).alias("response_id"), "status",
        F.when(resolved, merged).otherwise(own).alias("headers"),
    )
