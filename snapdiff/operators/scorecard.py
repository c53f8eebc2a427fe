"""Every watched repository's standing on one row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.json import json_array, json_doc, json_string, json_type
from snapdiff.functions.numeric import safe_int
from snapdiff.functions.text import url_file_name
from snapdiff.sources.landed import LandedTables

REPOSITORY_FEEDS = ("stargazers", "watchers", "forks", "issues", "releases")


def _downloads(element: Column) -> Column:
    """An asset's count: numbers lose their fraction, text counts if it holds a whole number, all else is 0."""
    count = F.try_variant_get(element, "$.download_count", "variant")
    text = json_string(count)
    number = F.when(json_type(count).rlike("BIGINT|DOUBLE|FLOAT|DECIMAL"), F.try_variant_get(count, "$", "double"))
    return (F.when(json_type(count) == "BIGINT", F.try_variant_get(count, "$", "bigint"))
            .when(text.isNotNull(), safe_int(text)).otherwise(safe_int(number)))


def _asset_counts(releases: DataFrame, ends: DataFrame) -> DataFrame:
    """Downloads per target and asset name in its first and its latest listing."""
    assets = (releases.select("run_id", "assets").join(ends.where(F.col("feed") == "releases"), "run_id")
              .select("target", "is_first", "is_last", F.explode(json_array(json_doc("assets"))).alias("e"))
              .where(F.schema_of_variant("e").startswith("OBJECT"))
              .select("target", "is_first", "is_last", url_file_name(json_string(F.col("e"), "$.browser_download_url")).alias("asset_name"),
                      _downloads(F.col("e")).alias("n")))
    return assets.groupBy("target", "asset_name").agg(
        F.sum(F.when(F.col("is_first"), F.col("n"))).alias("first"), F.sum(F.when(F.col("is_last"), F.col("n"))).alias("last"))


def repo_scorecard(tables: LandedTables, runs: DataFrame) -> DataFrame:
    """Stars, watchers, forks, open issues, downloads and the owner's followers of each repository.

    Each value comes from its feed's latest committed listing, and is NULL if
    there is none. Growth is measured from the first listing; downloads only over
    the asset names that both listings have. Only first and latest listings are
    read, and they are counted before anything is shuffled by repository.
    """
    ends = (runs.withColumn("is_first", F.col("prev_poll_id").isNull()).withColumn("is_last", F.col("next_poll_id").isNull())
            .where("is_first or is_last").select("run_id", "feed", "target", "is_first", "is_last"))
    # Open issues are the only records that count by their state.
    listings = {
        "stargazers": tables.repo_stargazers, "watchers": tables.repo_watchers, "forks": tables.repo_forks,
        "issues": tables.repo_issues.where("state = 'open'"), "followers": tables.org_followers,
    }
    records = reduce(DataFrame.unionByName, [
        table.select("run_id", F.lit(feed).alias("feed")) for feed, table in listings.items()])
    sizes = records.groupBy("run_id", "feed").agg(F.count("*").alias("n"))
    counted = ends.join(sizes, ["run_id", "feed"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))

    def size(feed: str, end: str = "is_last") -> Column:
        return F.max(F.when((F.col("feed") == feed) & F.col(end), F.col("n")))

    cards = counted.where(F.col("feed").isin(*REPOSITORY_FEEDS)).groupBy("target").agg(
        size("stargazers").alias("stars"), (size("stargazers") - size("stargazers", "is_first")).alias("stars_gained"),
        size("watchers").alias("watchers"), size("forks").alias("forks"), size("issues").alias("open_issues"),
        F.max(F.col("feed") == "releases").alias("has_releases"))
    named = F.col("asset_name").isNotNull()
    downloads = _asset_counts(tables.repo_releases, ends).groupBy("target").agg(
        F.sum("last").alias("downloads"), F.sum(F.when(named, F.col("last") - F.col("first"))).alias("downloads_gained"))
    followers = counted.where((F.col("feed") == "followers") & F.col("is_last")).select(
        F.col("target").alias("owner"), F.col("n").alias("followers"))
    known = lambda name: F.when(F.col("has_releases"), F.coalesce(name, F.lit(0)).cast("bigint")).alias(name)
    return (cards.join(downloads, "target", "left").withColumn("owner", F.split_part("target", F.lit("/"), F.lit(1)))
            .join(followers, "owner", "left")
            .select("target", "stars", "stars_gained", "watchers", "forks", "open_issues", known("downloads"),
                    known("downloads_gained"), "followers"))
