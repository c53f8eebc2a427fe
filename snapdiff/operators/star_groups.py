"""Accounts that star the same repositories at nearly the same time, the mark of bought stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.operators.components import components

DAY = 24 * 60 * 60 * 1_000_000


def star_times(stars: DataFrame, runs: DataFrame) -> DataFrame:
    """When each account starred each repository: target, login and the earliest time listed, in microseconds."""
    polls = runs.where(F.col("feed") == "stargazers").select("run_id", "target")
    return (stars.where("login is not null and starred_at is not null").join(polls, "run_id")
            .groupBy("target", "login").agg(F.min(F.unix_micros(F.col("starred_at").cast("timestamp"))).alias("at")))


def acting_together(stars: DataFrame, within: int = DAY) -> DataFrame:
    """Pairs of accounts that starred at least two repositories with at most ``within`` microseconds between them.

    Accounts meet only where they starred the same two repositories and the first
    of these within neighbouring spans of time. A repository that very many star on
    one day doesn't bring all of them together.
    """
    own = stars.groupBy("login").agg(F.array_sort(F.collect_list(F.struct("target", "at"))).alias("stars")).where("size(stars) > 1")
    first = own.select("login", "stars", F.posexplode("stars").alias("place", "one"))
    both = first.select("login", "one", F.explode(F.expr("slice(stars, place + 2, size(stars))")).alias("two")).select(
        "login", F.col("one.target").alias("t1"), F.col("two.target").alias("t2"), F.col("one.at").alias("at1"), F.col("two.at").alias("at2"),
        F.floor(F.col("one.at") / within).alias("span"))
    # The earlier of two looks for the later one in its own span and the next.
    earlier = both.withColumn("span", F.explode(F.array("span", F.col("span") + 1))).alias("a")
    near = F.expr(f"struct(a.at1, a.login) < struct(b.at1, b.login) and b.at1 - a.at1 <= {within} and abs(b.at2 - a.at2) <= {within}")
    same = F.expr("a.t1 = b.t1 and a.t2 = b.t2 and a.span = b.span")
    return (earlier.join(both.alias("b"), same & near)
            .select(F.least("a.login", "b.login").alias("login"), F.greatest("a.login", "b.login").alias("partner")).distinct())


def star_groups(pairs: DataFrame) -> DataFrame:
    """Accounts with partners: the smallest login of their group, its size, and the number of direct partners."""
    n_partners = (pairs.select(F.explode(F.array("login", "partner")).alias("login"))
                  .groupBy("login").agg(F.count("*").alias("n_partners")))
    roots = components(pairs).toDF("login", "root")
    members = n_partners.join(roots, "login", "left").withColumn("group_login", F.coalesce("root", "login"))
    sizes = members.groupBy("group_login").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "group_login").select("login", "group_login", "group_size", "n_partners")
