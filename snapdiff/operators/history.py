"""Member history across all committed polls: churn, returns and the register."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.operators.members import (
    KEY,
    is_leaving,
    is_new,
    known,
    presence,
)


def member_churn(snap: DataFrame, sizes: DataFrame) -> DataFrame:
    """Arrivals, departures and total per non-baseline committed poll, zeros included.

    A presence row counts at its own poll if the member is new there, and at the
    next one if the member is gone there, so the records are read and shuffled once.
    """
    none, n = F.lit(0).cast("bigint"), F.col("n")
    leaves = is_leaving() & F.col("member_key").isNotNull()
    changes = presence(snap).select("feed", "target", F.inline(F.array(
        F.struct("poll_id", F.when(is_new(), n).otherwise(none).alias("n_new"), none.alias("n_departed")),
        F.struct(F.when(leaves, F.col("next_poll_id")).alias("poll_id"), none.alias("n_new"), n.alias("n_departed")))))
    counts = changes.where(F.col("poll_id").isNotNull()).groupBy(*KEY).agg(
        F.sum("n_new").alias("n_new"), F.sum("n_departed").alias("n_departed"))
    polls = sizes.where(F.col("prev_poll_id").isNotNull()).select(*KEY, "total")
    return (
        polls.join(counts, KEY, "left")
        .select(*KEY,
                F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
                F.coalesce("n_departed", F.lit(0)).cast("bigint").alias("n_departed"),
                "total")
    )


def member_register(snap: DataFrame) -> DataFrame:
    """Per feed, target and non-NULL member: first and last poll seen, and in how many polls."""
    # Grouping on the presence partitioning (feed, target, key) needs no new shuffle.
    return known(presence(snap)).groupBy("feed", "target", "member_key").agg(
        F.min("poll_id").alias("first_poll_id"),
        F.max("poll_id").alias("last_poll_id"),
        F.count_distinct("poll_id").alias("n_polls"),
    )


def member_stays(snap: DataFrame) -> DataFrame:
    """One row per unbroken stay of a member: the polls from the first to the last that list it.

    ``to_poll_id`` is NULL while the member is in the latest snapshot. A stay goes
    on as long as each listing's previous committed poll lists the key as well.
    The records are sorted once: repeats share their poll's place in the window.
    """
    member = ["feed", "target", "member_key"]
    by_member = Window.partitionBy(*member).orderBy("poll_id")
    before, so_far = (by_member.rangeBetween(Window.unboundedPreceding, end) for end in (-1, Window.currentRow))
    held = (known(snap).select(*member, "poll_id", "prev_poll_id", "next_poll_id")
            .withColumn("goes_on", F.coalesce(F.max("poll_id").over(before) == F.col("prev_poll_id"), F.lit(False)))
            .withColumn("stay", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(so_far)))
    stays = held.groupBy(*member, "stay").agg(
        F.min("poll_id").alias("from_poll_id"), F.max("poll_id").alias("last_poll_id"),
        F.bool_or(F.col("next_poll_id").isNull()).alias("is_member"))
    return stays.select(*member, "from_poll_id", F.when(~F.col("is_member"), F.col("last_poll_id")).alias("to_poll_id"))


def rebuild_faults(stays: DataFrame, snap: DataFrame, runs: DataFrame) -> DataFrame:
    """Polls whose members the stays don't give back; empty if the history is whole.

    Each poll's members are compared by their number and the sum of their hashes.
    On the side of the stays these are running sums over the members who came and
    left, so no past snapshot is written out again.
    """
    value = F.xxhash64("member_key").cast("decimal(38,0)")
    came = stays.select("feed", "target", F.col("from_poll_id").alias("poll_id"), F.lit(1).alias("n"), value.alias("sum"))
    left = (stays.select("feed", "target", F.col("to_poll_id").alias("poll_id"), F.lit(-1).alias("n"), (-value).alias("sum"))
            .join(runs.select(*KEY, "next_poll_id"), KEY)
            .select("feed", "target", F.col("next_poll_id").alias("poll_id"), "n", "sum"))
    changes = came.unionByName(left).groupBy(*KEY).agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    so_far = Window.partitionBy("feed", "target").orderBy("poll_id").rowsBetween(Window.unboundedPreceding, 0)
    rebuilt = runs.select(*KEY).join(changes, KEY, "left").select(
        *KEY, *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(f"rebuilt_{c}") for c in ("n", "sum")])
    stored = known(snap).select(*KEY, "member_key").distinct().groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("sum"))
    return rebuilt.join(stored, KEY, "full").where(
        ~(F.col("rebuilt_n").eqNullSafe(F.coalesce("n", F.lit(0)))
          & F.col("rebuilt_sum").eqNullSafe(F.coalesce("sum", F.lit(0))))).select(*KEY)


def returning_members(snap: DataFrame) -> DataFrame:
    """Members counted as new at a poll who were members at some earlier poll.

    The alerts compare only with the previous poll, so a user who unstarred
    and starred again is announced as new; this lists those cases with the
    first poll the member was ever seen at.
    """
    return known(presence(snap)).where(is_new() & F.col("seen_before").isNotNull()).select(
        *KEY, "member_key", "first_poll_id").distinct()


def approx_distinct_members(snap: DataFrame, runs: DataFrame, feeds: list[str],
                            rsd: float = 0.01) -> DataFrame:
    """Estimated distinct member keys per feed and poll across all targets.

    HyperLogLog++ sketches are built per partition and merged, so the count
    never gathers one poll's members in a single task. ``rsd`` is the relative
    standard deviation of the estimate.
    """
    estimates = snap.where(F.col("member_key").isNotNull()).groupBy("feed", "poll_id").agg(
        F.approx_count_distinct("member_key", rsd).alias("n"))
    polls = runs.where(F.col("feed").isin(*feeds)).select("feed", "poll_id").distinct()
    return polls.join(estimates, ["feed", "poll_id"], "left").select(
        "feed", "poll_id", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("n_distinct"))
