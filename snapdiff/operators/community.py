"""Accounts and repositories seen across all watched projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENGAGEMENT = {
    "stargazers": "n_starred", "watchers": "n_watched", "forks": "n_forked", "issues": "n_reported",
    "followers": "n_followed",
}


def account_engagement(latest: DataFrame) -> DataFrame:
    """Per account: repositories it stars, watches and forks, issues it reported and owners it follows.

    ``latest`` holds the latest snapshots (feed, target, member_key, label). An
    issue's account is its reporter, the label; elsewhere it is the member key.
    """
    issue = F.col("feed") == "issues"
    ties = latest.select(
        F.when(issue, F.col("label")).otherwise(F.col("member_key")).alias("login"), "feed",
        F.when(issue, F.col("member_key")).otherwise(F.col("target")).alias("item"))
    return (ties.where(F.col("login").isNotNull()).distinct().groupBy("login")
            .agg(*[F.count_if(F.col("feed") == feed).alias(name) for feed, name in ENGAGEMENT.items()]))


def related_repositories(latest: DataFrame, n_related: int = 10) -> DataFrame:
    """For each repository, the others whose stargazers overlap most with its own.

    ``latest`` holds the latest stargazer snapshots (target, member_key).
    Accounts that star the same repositories are counted together first, so pairs
    are made once for each distinct set of repositories, not for each account.
    """
    sets = (latest.where(F.col("member_key").isNotNull()).groupBy("member_key")
            .agg(F.array_sort(F.collect_set("target")).alias("targets"))
            .groupBy("targets").agg(F.count(F.lit(1)).alias("n")))
    each = sets.select(F.explode("targets").alias("target"), "targets", "n")
    sizes = each.groupBy("target").agg(F.sum("n").alias("size"))
    shared = (each.select("target", F.explode("targets").alias("other_target"), "n")
              .where(F.col("target") != F.col("other_target"))
              .groupBy("target", "other_target").agg(F.sum("n").alias("shared")))
    scored = (shared.join(sizes, "target").join(sizes.toDF("other_target", "other_size"), "other_target")
              .withColumn("similarity", F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))))
    best = Window.partitionBy("target").orderBy(F.desc("similarity"), "other_target")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n_related)
            .select("target", F.col("rank").cast("bigint").alias("rank"), "other_target", "shared", "similarity"))
