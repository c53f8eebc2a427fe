"""Counter feeds: release download totals and formula install windows.

Counters are compared by subtraction with the previous committed poll. An
asset name seen for the first time has nothing to subtract from, so its
first downloads are never reported; a fall gives a negative delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.json import json_array, json_doc, json_integer, json_object, json_string
from snapdiff.functions.numeric import strict_greatest
from snapdiff.functions.text import url_file_name

RUN_KEYS = ["target", "poll_id", "prev_poll_id", "next_poll_id"]
WINDOWS = ("30d", "90d", "365d")


def _committed(records: DataFrame, runs: DataFrame, feed: str, columns: list[str]) -> DataFrame:
    feed_runs = runs.where(F.col("feed") == feed).select("run_id", *RUN_KEYS)
    return records.select("run_id", *columns).join(feed_runs, "run_id")


def explode_assets(releases: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per asset element of the release records of committed runs.

    ``asset_name`` is the text after the last '/' of the element's string
    ``browser_download_url``; ``download_count`` is kept only if it is a JSON
    integer. NULL, malformed or non-array ``assets`` give no rows, and so do
    elements that are not objects and a release without assets.
    """
    rel = _committed(releases, runs, "releases", ["release_id", "assets"])
    elements = rel.select(
        *RUN_KEYS, "release_id", F.explode(json_array(json_doc("assets"))).alias("e")).where(
        F.schema_of_variant("e").startswith("OBJECT"))
    return elements.select(
        *RUN_KEYS, "release_id",
        url_file_name(json_string(F.col("e"), "$.browser_download_url")).alias("asset_name"),
        json_integer(F.col("e"), "$.download_count").alias("download_count"),
    )


def asset_totals(assets: DataFrame) -> DataFrame:
    """Downloads per target, poll and file name, summed over all releases.

    The same file name in several releases adds up; a NULL name is dropped;
    the total is NULL when no element had a count.
    """
    return (
        assets.where(F.col("asset_name").isNotNull())
        .groupBy(*RUN_KEYS, "asset_name")
        .agg(F.sum("download_count").alias("download_count"))
    )


def compare_assets(rows: DataFrame) -> DataFrame:
    """Per compared poll and asset name: the current and previous totals, and where it occurs.

    ``rows`` are asset elements or per-poll totals (target, poll and its
    neighbours, asset_name, download_count). Every row counts once towards
    its own poll, as current, and once towards the poll after it, as
    previous, so one aggregation (partial sums before the shuffle) replaces
    two separate totals and a join between them.
    """
    roles = F.array(
        F.when(F.col("prev_poll_id").isNotNull(),
               F.struct(F.col("poll_id").alias("at"), F.lit(True).alias("is_cur"))),
        F.when(F.col("next_poll_id").isNotNull(),
               F.struct(F.col("next_poll_id").alias("at"), F.lit(False).alias("is_cur"))),
    )
    exploded = rows.where(F.col("asset_name").isNotNull()).select(
        "target", "asset_name", "download_count", F.explode(roles).alias("role")
    ).where(F.col("role").isNotNull())
    is_cur = F.col("role.is_cur")
    return exploded.groupBy("target", F.col("role.at").alias("poll_id"), "asset_name").agg(
        F.sum(F.when(is_cur, F.col("download_count"))).alias("cur_count"),
        F.sum(F.when(~is_cur, F.col("download_count"))).alias("prev_count"),
        F.max(is_cur).alias("in_cur"),
        F.max(~is_cur).alias("in_prev"),
    )


def asset_deltas(rows: DataFrame) -> DataFrame:
    """Per non-baseline poll and asset name present in both polls: the change and the gate.

    ``net_delta`` sums the target's non-NULL deltas at that poll; release
    alerts go out only when it is positive (``gate_open``), so +3 on one asset
    and -5 on another send nothing.
    """
    both = compare_assets(rows).where(F.col("in_cur") & F.col("in_prev"))
    deltas = both.withColumn("delta", F.col("cur_count") - F.col("prev_count"))
    # Aggregate then join back instead of a window, so a target with very many
    # asset names is summed map-side and its join can be split when skewed.
    net = deltas.groupBy("target", "poll_id").agg(F.sum("delta").alias("net_delta"))
    return deltas.join(net, ["target", "poll_id"]).select(
        "target", "poll_id", "asset_name", "prev_count", "cur_count", "delta", "net_delta",
        F.coalesce(F.col("net_delta") > 0, F.lit(False)).alias("gate_open"),
    )


def first_seen_assets(rows: DataFrame) -> DataFrame:
    """Asset names at a non-baseline poll that the previous poll did not have."""
    return compare_assets(rows).where(F.col("in_cur") & ~F.col("in_prev")).select(
        "target", "poll_id", "asset_name", F.col("cur_count").alias("download_count"))


def install_windows(formulae: DataFrame, runs: DataFrame) -> DataFrame:
    """The 30, 90 and 365 day install counts of each committed formula poll.

    ``analytics.install.<window>`` is read as a map so that the formula's
    whole name is one key, dots, ``@`` and ``+`` included. A count counts
    only if it is a JSON integer. Repeated records of a run are identical.
    """
    rows = _committed(formulae, runs, "formulae", ["formula_name", "analytics"])
    doc = json_doc("analytics")
    counts = [
        json_integer(F.try_element_at(json_object(doc, f"$.install['{w}']"), F.col("formula_name")))
        .alias(f"installs_{w}")
        for w in WINDOWS
    ]
    # Extract first, then drop the repeated records: the shuffle carries three
    # numbers per record instead of the whole analytics document.
    return rows.select(*RUN_KEYS, *counts).distinct()


def install_deltas(installs: DataFrame) -> DataFrame:
    """Per non-baseline formula poll: the three window deltas and the largest of them.

    ``new_installs`` is NULL when any delta is NULL; a window that cannot be
    compared is never skipped in favour of the others.
    """
    names = [f"installs_{w}" for w in WINDOWS]
    cur = installs.where(F.col("prev_poll_id").isNotNull()).select(
        "target", "poll_id", *[F.col(n).alias(f"cur_{n}") for n in names])
    prev = installs.where(F.col("next_poll_id").isNotNull()).select(
        "target", F.col("next_poll_id").alias("poll_id"), *[F.col(n).alias(f"prev_{n}") for n in names])
    joined = cur.join(prev, ["target", "poll_id"])
    deltas = [(F.col(f"cur_{n}") - F.col(f"prev_{n}")).alias(f"d_{w}") for n, w in zip(names, WINDOWS)]
    out = joined.select("target", "poll_id", *deltas)
    return out.withColumn(
        "new_installs", strict_greatest(*[F.col(f"d_{w}") for w in WINDOWS]))
