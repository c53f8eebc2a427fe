"""Resolve not-modified revisits of a web archive to the response that they repeat.

A crawler that gets "304 Not Modified" stores a revisit without a body. The page
as of that time is the latest earlier full response for the same canonical URL,
with the headers that a 304 may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 response may carry to update the stored ones.
UPDATED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: str | Column) -> Column:
    """Host in lower case without ``www.``, path and query without tracking parameters; no scheme or fragment. An empty path is ``/``."""
    rest = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    rest = F.regexp_replace(F.regexp_replace(rest, r"([?&])(?:utm_[^&]*(?:&|$))+", "$1"), r"[?&]+$", "")
    host = F.regexp_extract(rest, r"^[^/?]*", 0)
    path = F.substr(rest, F.length(host) + 1)
    return F.concat(F.regexp_replace(F.lower(host), r"^www\.|:(80|443)$", ""), F.when(path.startswith("/"), "").otherwise("/"), path)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Find the response behind every revisit.

    ``captures`` has record_id, url, fetched_at (timestamp), kind (``response`` or
    ``revisit``), etag, last_modified and headers (an array of name and value).
    Returns one row per revisit: record_id, canonical_url, fetched_at, refers_to
    (the record of the latest response fetched before it, the largest id if
    several were fetched together), outcome and headers.

    The outcome is ``missing`` without such a response, ``changed`` if the
    validators that both have differ (the entity tag decides before the date),
    ``unchecked`` if they share none, else ``resolved``. Only unchanged pages get
    headers: those of the response, updated by the revisit. A NULL URL or time
    matches nothing. Other columns are not read.

    A URL fetched very often is split by day: each day first passes on its latest
    response, so no task needs all captures of one URL.
    """
    day = F.to_date("fetched_at")
    response = F.when(F.col("kind") == "response", F.struct("fetched_at", "record_id", "etag", "last_modified", "headers"))
    rows = captures.select("record_id", canonical_url("url").alias("canonical_url"), "fetched_at", "kind", "etag",
                           "last_modified", "headers", day.alias("day"), F.unix_micros("fetched_at").alias("at"), response.alias("response"))
    known = F.col("canonical_url").isNotNull() & F.col("fetched_at").isNotNull()
    unknown = rows.where(~known & (F.col("kind") == "revisit")).withColumn("found", F.lit(None).cast(rows.schema["response"].dataType))
    rows = rows.where(known)
    per_day = rows.where("kind = 'response'").groupBy("canonical_url", "day").agg(F.max("response").alias("latest"))
    days = (rows.where("kind = 'revisit'").select("canonical_url", "day").distinct()
            .join(per_day, ["canonical_url", "day"], "full"))
    earlier_days = Window.partitionBy("canonical_url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("canonical_url", "day", F.last("latest", ignorenulls=True).over(earlier_days).alias("carried"))
    earlier = Window.partitionBy("canonical_url", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (rows.withColumn("same_day", F.max("response").over(earlier)).where("kind = 'revisit'")
             .join(carried, ["canonical_url", "day"], "left")
             .withColumn("found", F.coalesce("same_day", "carried")).select(unknown.columns).union(unknown))
    tag = lambda column: F.regexp_replace(column, "^W/", "")
    same = F.coalesce(tag("etag") == tag("found.etag"), F.col("last_modified") == F.col("found.last_modified"))
    outcome = (F.when(F.col("found").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked"))
    updates = F.filter(F.coalesce("headers", F.expr("cast(array() as array<struct<name:string,value:string>>)")),
                       lambda h: F.lower(h["name"]).isin(*UPDATED))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    kept = F.filter("found.headers", lambda h: ~F.array_contains(names, F.lower(h["name"])))
    return (found.withColumn("outcome", outcome)
            .select("record_id", "canonical_url", "fetched_at", F.col("found.record_id").alias("refers_to"), "outcome",
                    F.when(F.col("outcome").isin("resolved", "unchecked"), F.concat(F.coalesce(kept, F.array_except(updates, updates)), updates))
                    .alias("headers")))
