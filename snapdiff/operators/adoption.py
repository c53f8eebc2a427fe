"""How a repository's audience grows: stars since its first day, and downloads by release."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.json import json_array, json_doc, json_integer, json_string


def star_history(stargazers: DataFrame, runs: DataFrame) -> DataFrame:
    """New and total stars per repository and day, from the stars' own times in its latest listing.

    An account counts once, on the UTC day of its earliest time; accounts without
    one are left out, and so are stars withdrawn before that listing.
    """
    latest = runs.where((F.col("feed") == "stargazers") & F.col("next_poll_id").isNull()).select("run_id", "target")
    day = F.to_date(F.to_utc_timestamp(F.min("starred_at"), F.current_timezone()))
    firsts = (stargazers.where("login is not null and starred_at is not null").select("run_id", "login", "starred_at")
              .join(latest, "run_id").groupBy("target", "login").agg(day.alias("day")))
    so_far = Window.partitionBy("target").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return firsts.groupBy("target", "day").agg(F.count("*").alias("new_stars")).withColumn("stars", F.sum("new_stars").over(so_far))


def release_adoption(releases: DataFrame, runs: DataFrame) -> DataFrame:
    """Each release's downloads, and its share of what the repository gained since monitoring began.

    An asset is a download address of a release. Its readings are the whole numbers
    listed for it, one per poll; what it gained is the sum of all increases from one
    reading to the next. A release that the first listing lacks starts from 0.
    """
    key = ["target", "release_id"]
    feed_runs = runs.where(F.col("feed") == "releases").select("run_id", "target", "poll_id", F.col("prev_poll_id").isNull().alias("is_first"))
    listed = releases.select("run_id", "release_id", "tag_name", "published_at", "assets").join(feed_runs, "run_id")
    known = listed.groupBy(*key).agg(F.max_by(F.struct("tag_name", "published_at"), "poll_id").alias("last"), F.max("is_first").alias("in_first"))
    readings = (listed.select(*key, "poll_id", F.explode(json_array(json_doc("assets"))).alias("e"))
                .where(F.schema_of_variant("e").startswith("OBJECT"))
                .select(*key, "poll_id", json_string(F.col("e"), "$.browser_download_url").alias("url"),
                        json_integer(F.col("e"), "$.download_count").alias("n"))
                .where("url is not null and n is not null").groupBy(*key, "url", "poll_id").agg(F.max("n").alias("n")))
    in_order = Window.partitionBy(*key, "url").orderBy("poll_id")
    grown = readings.select(*key, "url", "n", F.lag("n").over(in_order).alias("before"), F.lead("n").over(in_order).isNull().alias("is_last"))
    none = F.lit(0).cast("bigint")
    sums = grown.groupBy(*key).agg(
        F.sum(F.when(F.col("is_last"), F.col("n"))).alias("downloads"), F.sum(F.greatest(F.col("n") - F.col("before"), none)).alias("increases"),
        F.sum(F.when(F.col("before").isNull(), F.greatest("n", none))).alias("first_readings"))
    out = known.join(sums, key, "left").select(
        *key, "last.tag_name", "last.published_at", F.coalesce("downloads", none).alias("downloads"),
        (F.coalesce("increases", none) + F.when(F.col("in_first"), none).otherwise(F.coalesce("first_readings", none))).alias("new_downloads"))
    gained = F.sum("new_downloads").over(Window.partitionBy("target"))
    return out.withColumn("share", F.when(gained != 0, F.col("new_downloads") / gained))
