"""Timing of the poller and of the APIs it reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _seconds_between(start: str, end: str):
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1e6)


def poll_durations(poll_runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per feed, target and final status: how many runs finished and how long they took.

    Runs that never finished are left out. Quantiles are approximate
    (``percentile_approx`` sketches merge across partitions, so one busy
    target never needs all its runs in one task).
    """
    runs = poll_runs.where(F.col("finished_at").isNotNull()).select(
        "run_id", "feed", "target", "status", "started_at", "finished_at").distinct()
    seconds = _seconds_between("started_at", "finished_at")
    quantiles = F.percentile_approx(seconds, [0.5, 0.95], accuracy)
    return runs.groupBy("feed", "target", "status").agg(
        F.count(F.lit(1)).alias("n_runs"),
        quantiles.alias("q"),
        F.max(seconds).alias("max_seconds"),
    ).select(
        "feed", "target", "status", "n_runs",
        F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p95_seconds"), "max_seconds",
    )


def star_arrival_lag(stargazers: DataFrame, runs: DataFrame) -> DataFrame:
    """How long after ``starred_at`` each star was first listed by a compared poll.

    For every repository and login, the first committed poll that lists it
    is found (the smallest poll, summed map-side as a minimum); stars first
    seen at the repository's baseline poll predate the monitor and are left
    out, as are records without ``starred_at``. ``listed_at`` is when that
    poll's run started; ``runs`` is a lineage that carries ``started_at``.
    """
    rows = (
        stargazers.where(F.col("login").isNotNull()).select("run_id", "login", "starred_at")
        .join(runs.where(F.col("feed") == "stargazers").select(
            "run_id", "target", "poll_id", "prev_poll_id", "started_at"), "run_id")
    )
    first = rows.groupBy("target", "login").agg(
        F.min(F.struct("poll_id", "prev_poll_id", "started_at", "starred_at")).alias("f"))
    return first.where(
        F.col("f.prev_poll_id").isNotNull() & F.col("f.starred_at").isNotNull()
    ).select(
        "target", "login",
        F.col("f.poll_id").alias("first_poll_id"),
        F.col("f.starred_at").alias("starred_at"),
        F.col("f.started_at").alias("listed_at"),
        ((F.unix_micros(F.col("f.started_at")) - F.unix_micros(F.col("f.starred_at"))) / F.lit(1e6))
        .alias("lag_seconds"),
    )
