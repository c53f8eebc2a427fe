"""The polls log: which polls committed and which poll each is compared with.

A poll of a feed for a target is committed when its run succeeded. Failed
and never-finished runs, repeated log lines and skipped polls add nothing, so
a poll is compared with the latest earlier committed poll of the same feed and
target, wherever that is; gaps are normal. The first committed poll of a feed
and target is its baseline and raises no alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN_COLUMNS = ("run_id", "session_id", "poll_id", "feed", "target")


def committed_runs(poll_runs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per succeeded run, with any ``extra`` columns; log lines repeated verbatim count once.

    Repeated lines are whole copies, so a plain ``distinct`` removes them.
    Grouping on every column keeps the aggregation hash-based and lets
    filters on feed or target pass through it to the scan.
    """
    return poll_runs.where(F.col("status") == "succeeded").select(*RUN_COLUMNS, *extra).distinct()


def with_neighbours(committed: DataFrame, same_session: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ``prev_poll_id`` and ``next_poll_id`` to committed runs.

    ``prev_poll_id`` is the poll this one is compared with (NULL for a
    baseline); ``next_poll_id`` is the poll that will be compared with this
    one. Carrying both on every run lets a snapshot record serve as "current"
    and as "previous" after a single join on ``run_id``, without joining the
    large record tables to the log by target and poll.

    With ``same_session`` a restart of the monitor starts fresh baselines: a
    neighbour from another session does not count.

    The window holds one feed and target's polls, which grow with time, not
    with the number of members, so a large target costs no more than a small one.
    """
    w = Window.partitionBy("feed", "target").orderBy("poll_id")
    prev_poll, next_poll = F.lag("poll_id").over(w), F.lead("poll_id").over(w)
    if same_session:
        prev_poll = F.when(F.lag("session_id").over(w) == F.col("session_id"), prev_poll)
        next_poll = F.when(F.lead("session_id").over(w) == F.col("session_id"), next_poll)
    return committed.select(
        *RUN_COLUMNS, *extra,
        prev_poll.alias("prev_poll_id"),
        next_poll.alias("next_poll_id"),
    )


def lineage(poll_runs: DataFrame, same_session: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Committed runs with their neighbours, straight from the poll log."""
    return with_neighbours(committed_runs(poll_runs, extra), same_session, extra)


def polls_log(poll_runs: DataFrame) -> DataFrame:
    """The polls log: feed, target, poll_id, prev_poll_id, session_id."""
    return lineage(poll_runs).select("feed", "target", "poll_id", "prev_poll_id", "session_id")


def focus(runs: DataFrame, polls: DataFrame) -> DataFrame:
    """Restrict a lineage to the comparisons that produce the given polls' results.

    ``polls`` holds (feed, target, poll_id). A run keeps ``prev_poll_id`` only
    if it is one of those polls (so it is compared), and ``next_poll_id`` only
    if its next poll is one of them (so it serves as that poll's previous
    snapshot). Other runs are dropped, so monitors built on the result read
    and compare only what these polls need.
    """
    wanted = polls.select("feed", "target", "poll_id").distinct()
    is_focus = wanted.withColumn("is_focus", F.lit(True))
    next_focus = wanted.select(
        "feed", "target", F.col("poll_id").alias("next_poll_id"), F.lit(True).alias("next_is_focus"))
    joined = (runs.join(is_focus, ["feed", "target", "poll_id"], "left")
              .join(next_focus, ["feed", "target", "next_poll_id"], "left"))
    return joined.where(F.col("is_focus") | F.col("next_is_focus")).select(
        *RUN_COLUMNS,
        F.when(F.col("is_focus"), F.col("prev_poll_id")).alias("prev_poll_id"),
        F.when(F.col("next_is_focus"), F.col("next_poll_id")).alias("next_poll_id"),
    )

