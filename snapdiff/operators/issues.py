"""How each repository's open issues change from poll to poll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("n_opened", "n_reopened", "n_closed", "n_removed", "n_open")


def _change(poll: str, **flags: Column) -> Column:
    """What one issue adds to the counts of a poll."""
    return F.struct(F.col(poll).alias("poll_id"), *[
        F.coalesce(flags.get(name, F.lit(False)), F.lit(False)).cast("bigint").alias(name) for name in COUNTS])


def issue_backlog(issues: DataFrame, runs: DataFrame) -> DataFrame:
    """Issues opened, reopened, closed and removed at each compared poll, and those open then.

    An issue first listed as closed changes nothing. Every compared poll has a
    row, zeros included. The records are shuffled once, by repository and issue,
    so a large repository spreads over many tasks.
    """
    polls = runs.where(F.col("feed") == "issues").select("run_id", "target", "poll_id", "prev_poll_id", "next_poll_id")
    listed = (issues.select("run_id", "id", F.coalesce(F.col("state") == "open", F.lit(False)).alias("is_open"))
              .join(polls, "run_id").repartition("target", "id")
              .groupBy("target", "id", "poll_id", "prev_poll_id", "next_poll_id").agg(F.max("is_open").alias("is_open")))
    by_issue = Window.partitionBy("target", "id").orderBy("poll_id")
    followed = listed.select(
        "target", "poll_id", "next_poll_id", "is_open",
        F.when(F.lag("poll_id").over(by_issue) == F.col("prev_poll_id"), F.lag("is_open").over(by_issue)).alias("was_open"),
        F.coalesce(F.lead("poll_id").over(by_issue) == F.col("next_poll_id"), F.lit(False)).alias("stays_listed"))
    is_open, was_open = F.col("is_open"), F.col("was_open")
    changes = followed.select("target", F.inline(F.array(
        _change("poll_id", n_opened=is_open & was_open.isNull(), n_reopened=is_open & ~was_open,
                n_closed=~is_open & was_open, n_open=is_open),
        _change("next_poll_id", n_removed=is_open & ~F.col("stays_listed")))))
    counts = changes.groupBy("target", "poll_id").agg(*[F.sum(name).alias(name) for name in COUNTS])
    return (polls.where(F.col("prev_poll_id").isNotNull()).join(counts, ["target", "poll_id"], "left")
            .select("target", "poll_id", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in COUNTS]))
