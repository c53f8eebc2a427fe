"""Membership snapshots and how consecutive snapshots differ.

A snapshot is every record of one committed run, repeats kept. Members are
compared by key only with the previous committed snapshot of the same feed
and target: a member who left and came back is new again, nothing is
deduplicated, and a NULL key never matches, so it is new at every poll.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.feeds import MemberFeed

KEY = ["feed", "target", "poll_id"]
SNAPSHOT_COLUMNS = ["feed", "target", "poll_id", "prev_poll_id", "next_poll_id", "member_key", "label"]


def member_records(records: DataFrame, feed: MemberFeed, runs: DataFrame) -> DataFrame:
    """Project one feed's records to member key and label, keeping committed runs only.

    ``runs`` is the lineage (committed runs with neighbours). The join is on
    ``run_id`` alone, and the target and poll come from the poll log.
    """
    projected = records.select(
        "run_id", feed.key().alias("member_key"), feed.label().alias("label"))
    feed_runs = runs.where(F.col("feed") == feed.feed).select(
        "run_id", "feed", "target", "poll_id", "prev_poll_id", "next_poll_id")
    return projected.join(feed_runs, "run_id").select(*SNAPSHOT_COLUMNS)


def snapshots(records_by_feed: dict[MemberFeed, DataFrame], runs: DataFrame) -> DataFrame:
    """Snapshot records of several membership feeds, as one DataFrame."""
    parts = [member_records(df, feed, runs) for feed, df in records_by_feed.items()]
    return reduce(DataFrame.unionByName, parts)


def previous_rows(snap: DataFrame) -> DataFrame:
    """Records of every snapshot that a later poll is compared with, relabelled to that poll."""
    return snap.where(F.col("next_poll_id").isNotNull()).select(
        "feed", "target",
        F.col("next_poll_id").alias("poll_id"),
        F.col("poll_id").alias("prev_poll_id"),
        "member_key", "label",
    )


PRESENCE_KEY = ["feed", "target", "member_key", "null_group"]
#: Groups that share the NULL keys of one target's poll.
NULL_GROUPS = 64


def presence(snap: DataFrame) -> DataFrame:
    """Per feed, target, member key, committed poll and label: how many rows hold it.

    Each row also carries the poll's neighbours from the lineage and the
    polls at which the key was seen just before and just after
    (``seen_before``, ``seen_after``), plus the first poll holding it.

    The records are shuffled once, by feed, target and key; the per-label
    count and the window both run on that partitioning without another
    exchange. A window partition holds one key's polls, so its size is
    bounded by the number of polls whatever the target's size, and repeated
    rows travel as counts. Range frames over ``poll_id`` find the nearest
    other poll holding the key even when several labels share a poll.

    A NULL key never matches, so NULL keys are grouped per poll and by the task
    that read them (``null_group``, up to ``NULL_GROUPS``): they are never seen at another
    poll, which makes them new at every compared poll, and they cannot pile up
    in one partition. Their counts come in as many rows, to be added up.
    """
    dealt = F.col("poll_id") * NULL_GROUPS + F.spark_partition_id() % NULL_GROUPS
    grouped = snap.withColumn("null_group", F.when(F.col("member_key").isNull(), dealt))
    keyed = grouped.repartition(*PRESENCE_KEY)
    poll_cols = [*PRESENCE_KEY, "poll_id", "prev_poll_id", "next_poll_id"]
    per_label = keyed.groupBy(*poll_cols, "label").agg(F.count(F.lit(1)).alias("n"))
    ordered = Window.partitionBy(*PRESENCE_KEY).orderBy("poll_id")
    before = ordered.rangeBetween(Window.unboundedPreceding, -1)
    after = ordered.rangeBetween(1, Window.unboundedFollowing)
    whole = Window.partitionBy(*PRESENCE_KEY)
    return per_label.select(
        *poll_cols, "label", "n",
        F.max("poll_id").over(before).alias("seen_before"),
        F.min("poll_id").over(after).alias("seen_after"),
        F.min("poll_id").over(whole).alias("first_poll_id"),
    )


def known(rows: DataFrame) -> DataFrame:
    """Presence rows of non-NULL keys."""
    return rows.where(F.col("member_key").isNotNull())


def is_new() -> Column:
    """A compared poll holds the key but its previous poll did not."""
    return F.col("prev_poll_id").isNotNull() & (
        F.col("seen_before").isNull() | (F.col("seen_before") != F.col("prev_poll_id")))


def is_leaving() -> Column:
    """The key's poll has a next poll that no longer holds it."""
    return F.col("next_poll_id").isNotNull() & (
        F.col("seen_after").isNull() | (F.col("seen_after") != F.col("next_poll_id")))


def _label_counts(rows: DataFrame, poll: str) -> DataFrame:
    """(feed, target, poll_id, member_key, label, n) from presence rows."""
    return rows.select("feed", "target", F.col(poll).alias("poll_id"), "member_key", "label", "n")


def _expand(counts: DataFrame) -> DataFrame:
    """One row per counted record."""
    return counts.select(
        *KEY, "member_key",
        F.explode(F.array_repeat(F.col("label"), F.col("n").cast("int"))).alias("label"))


def new_label_counts(snap: DataFrame, present: DataFrame | None = None) -> DataFrame:
    """New rows of every compared poll (NULL keys included), counted per key and label."""
    present = presence(snap) if present is None else present
    return _label_counts(present.where(is_new()), "poll_id")


def new_rows(snap: DataFrame) -> DataFrame:
    """Every current record whose key is NULL or absent from the previous snapshot."""
    return _expand(new_label_counts(snap))


def departed_label_counts(present: DataFrame) -> DataFrame:
    """Rows of each previous snapshot whose key the next snapshot lacks, per key and label."""
    return _label_counts(known(present).where(is_leaving()), "next_poll_id")


def departed_rows(snap: DataFrame) -> DataFrame:
    """Every previous record with a non-NULL key absent from the current snapshot."""
    return _expand(departed_label_counts(presence(snap)))


def snapshot_sizes(records_by_feed: dict[MemberFeed, DataFrame], runs: DataFrame) -> DataFrame:
    """Rows per committed snapshot, baselines included; an empty snapshot gives 0.

    Records are counted per run before anything is joined, so only one small
    row per run crosses the network.
    """
    counts = reduce(DataFrame.unionByName, [
        df.groupBy("run_id").agg(F.count(F.lit(1)).alias("total"))
        for df in records_by_feed.values()
    ])
    feeds = [feed.feed for feed in records_by_feed]
    member_runs = runs.where(F.col("feed").isin(*feeds))
    return member_runs.join(counts, "run_id", "left").select(
        *KEY, "prev_poll_id", "next_poll_id",
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
    )


def name_rollup(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Sum counted rows per key and list their non-NULL labels, repeats kept, in code-point order.

    ``counts`` has a label and its row count ``n``, so a label repeated many
    times travels as one row.
    """
    per_label = counts.groupBy(*keys, "label").agg(F.sum("n").alias("n"))
    grouped = per_label.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n_new"),
        F.array_sort(F.collect_list(
            F.when(F.col("label").isNotNull(), F.struct("label", "n")))).alias("labels"),
    )
    names = F.flatten(F.transform(
        "labels", lambda x: F.array_repeat(x["label"], x["n"].cast("int"))))
    return grouped.select(*keys, "n_new", F.array_join(names, ", ").alias("names"))


def latest_rows(snap: DataFrame) -> DataFrame:
    """Records of each feed and target's latest committed snapshot."""
    return snap.where(F.col("next_poll_id").isNull()).select(*KEY, "member_key", "label")


def for_targets(df: DataFrame, watchlist: list[str] | DataFrame, on: str = "target") -> DataFrame:
    """Rows whose ``on`` column equals a watchlist entry exactly.

    A literal list becomes an ``IN`` filter that Catalyst pushes towards the
    scans; a watchlist DataFrame (one column named ``on``) becomes a
    left-semi join, so listing a target twice changes nothing.
    """
    if isinstance(watchlist, DataFrame):
        return df.join(watchlist.select(on), on, "left_semi")
    return df.where(F.col(on).isin(*watchlist))
