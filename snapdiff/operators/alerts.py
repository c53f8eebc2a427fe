"""Alerts of the seven monitors, one schema for all.

``alert_id`` is a hash of feed, target, poll and item, so an alert computed
again anywhere has the same id. ``item`` is the asset name for release
alerts and '' otherwise; ``total`` is NULL for the two counter feeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.feeds import MEMBER_FEEDS
from snapdiff.functions.messages import alert_id, alert_text
from snapdiff.operators.members import KEY, name_rollup, new_label_counts

ALERT_COLUMNS = ["alert_id", "feed", "target", "poll_id", "item", "n_new", "total", "message"]


def _finish(df: DataFrame, message: Column) -> DataFrame:
    return df.select(
        alert_id(F.col("feed"), F.col("target"), F.col("poll_id"), F.col("item")).alias("alert_id"),
        "feed", "target", "poll_id", "item",
        F.col("n_new").cast("bigint").alias("n_new"),
        F.col("total").cast("bigint").alias("total"),
        message.alias("message"),
    )


def member_alerts(snap: DataFrame, sizes: DataFrame) -> DataFrame:
    """One alert per non-baseline poll with new members: count, names and new total.

    ``snap`` holds the snapshot records of one or more membership feeds and
    ``sizes`` their row counts per snapshot.
    """
    rolled = name_rollup(new_label_counts(snap), KEY)
    totals = sizes.select(*KEY, "total")
    joined = rolled.join(totals, KEY).withColumn("item", F.lit(""))
    message = None
    for feed in MEMBER_FEEDS:
        text = alert_text(feed, F.col("n_new"), F.col("target"), F.col("names"), F.col("total"))
        message = (F.when(F.col("feed") == feed, text) if message is None
                   else message.when(F.col("feed") == feed, text))
    return _finish(joined, message)


def release_alerts(deltas: DataFrame) -> DataFrame:
    """One alert per asset name that grew, when the target's net change is positive."""
    grew = deltas.where(F.col("gate_open") & (F.col("delta") > 0)).select(
        F.lit("releases").alias("feed"), "target", "poll_id",
        F.col("asset_name").alias("item"), F.col("delta").alias("n_new"),
        F.lit(None).cast("bigint").alias("total"))
    return _finish(grew, alert_text("releases", F.col("n_new"), F.col("target"), item=F.col("item")))


def formula_alerts(deltas: DataFrame) -> DataFrame:
    """One alert per formula poll whose largest window increase is positive."""
    grew = deltas.where(F.col("new_installs") > 0).select(
        F.lit("formulae").alias("feed"), "target", "poll_id", F.lit("").alias("item"),
        F.col("new_installs").alias("n_new"), F.lit(None).cast("bigint").alias("total"))
    return _finish(grew, alert_text("formulae", F.col("n_new"), F.col("target")))


def union_alerts(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, [p.select(*ALERT_COLUMNS) for p in parts])
