"""Operational checks on the poller and on landed records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.json import json_array, json_doc, json_object, json_string
from snapdiff.functions.text import url_file_name
from snapdiff.operators.counters import WINDOWS


def poll_coverage(poll_runs: DataFrame) -> DataFrame:
    """Per feed and target: runs by status, first and last committed poll, polls missed between."""
    runs = poll_runs.select("run_id", "feed", "target", "poll_id", "status").distinct()
    ok = F.col("status") == "succeeded"
    agg = runs.groupBy("feed", "target").agg(
        F.count_if(ok).alias("n_succeeded"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(F.col("status") == "running").alias("n_running"),
        F.min(F.when(ok, F.col("poll_id"))).alias("first_poll_id"),
        F.max(F.when(ok, F.col("poll_id"))).alias("last_poll_id"),
        F.count_distinct(F.when(ok, F.col("poll_id"))).alias("n_committed_polls"),
    )
    span = F.col("last_poll_id") - F.col("first_poll_id") + 1
    return agg.select(
        "feed", "target",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_succeeded", "n_failed", "n_running")],
        "first_poll_id", "last_poll_id",
        F.coalesce(span - F.col("n_committed_polls"), F.lit(0)).cast("bigint").alias("n_missed"),
    )


def _login_missing() -> Column:
    return F.col("login").isNull()


def _fork_owner_missing() -> Column:
    return json_string(json_doc("fork_owner"), "$.login").isNull()


def _assets_bad() -> Column:
    return json_array(json_doc("assets")).isNull()


def _analytics_bad() -> Column:
    return json_object(json_doc("analytics")).isNull()


# Per feed: its landed table and the record-level check that makes a record unusable.
RECORD_CHECKS = {
    "stargazers": ("repo_stargazers", "missing_key", _login_missing),
    "watchers": ("repo_watchers", "missing_key", _login_missing),
    "forks": ("repo_forks", "missing_key", _fork_owner_missing),
    "issues": ("repo_issues", None, None),
    "followers": ("org_followers", "missing_key", _login_missing),
    "releases": ("repo_releases", "bad_json", _assets_bad),
    "formulae": ("formula_analytics", "bad_json", _analytics_bad),
}


#: Rows that one count gives at a time.
REPEATED_AT_ONCE = 10_000


def quarantine(records: dict[str, DataFrame], poll_runs: DataFrame) -> DataFrame:
    """Records the monitors cannot use, each with the first reason that applies.

    Reasons, in order: ``unknown_run`` (run not in the poll log),
    ``uncommitted_run`` (its run did not succeed), then the feed's own check.
    Nothing is removed from other results; this only reports.

    Records meet the poll log as counts per run and reason. One by one they are so
    alike, and so small when compressed, that a single task would sort millions of them.
    """
    parts = []
    for feed, df in records.items():
        _, reason, check = RECORD_CHECKS[feed]
        own = F.when(check(), F.lit(reason)) if check else F.lit(None).cast("string")
        parts.append(df.select(F.lit(feed).alias("feed"), "run_id", own.alias("record_reason")))
    rows = reduce(DataFrame.unionByName, parts).groupBy("feed", "run_id", "record_reason").agg(F.count("*").alias("n"))
    status = poll_runs.select("run_id", "status").distinct()
    reason = (
        F.when(F.col("status").isNull(), F.lit("unknown_run"))
        .when(F.col("status") != "succeeded", F.lit("uncommitted_run"))
        .otherwise(F.col("record_reason"))
    )
    unusable = rows.join(status, "run_id", "left").select(
        "feed", "run_id", reason.alias("reason"), "n").where(F.col("reason").isNotNull())
    # One row per record again, in short arrays even for a run with very many records.
    left = unusable.withColumn("left", F.explode(F.sequence(F.col("n"), F.lit(1), F.lit(-REPEATED_AT_ONCE))))
    repeated = F.array_repeat("reason", F.least("left", F.lit(REPEATED_AT_ONCE)).cast("int"))
    return left.select("feed", "run_id", F.explode(repeated).alias("reason"))


def count_problem(count: Column) -> Column:
    """Why a JSON value isn't a whole number: missing, text, number or other; NULL if it is one."""
    kind = F.schema_of_variant(count)
    return (F.when(count.isNull() | (kind == "VOID"), "missing").when(kind == "BIGINT", None).when(kind == "STRING", "text")
            .when(kind.rlike("^(DOUBLE|FLOAT|DECIMAL)"), "number").otherwise("other"))


def invalid_counts(releases: DataFrame, formulae: DataFrame, runs: DataFrame) -> DataFrame:
    """Download and install counts of committed polls that aren't whole numbers, with what was found instead.

    Such counts are left out of totals and keep alerts from being sent. Release
    records count each time they are repeated; a formula's repeated records once.
    """
    def committed(records: DataFrame, feed: str) -> DataFrame:
        return records.join(runs.where(F.col("feed") == feed).select("run_id", "feed", "target", "poll_id"), "run_id")

    assets = (committed(releases.select("run_id", "assets"), "releases")
              .select("feed", "target", "poll_id", F.explode(json_array(json_doc("assets"))).alias("e"))
              .where(F.schema_of_variant("e").startswith("OBJECT"))
              .select("feed", "target", "poll_id", url_file_name(json_string(F.col("e"), "$.browser_download_url")).alias("item"),
                      F.try_variant_get("e", "$.download_count", "variant").alias("count")))
    windows = F.array(*[F.struct(F.lit(w).alias("item"), F.try_element_at(
        json_object(F.col("doc"), f"$.install['{w}']"), F.col("formula_name")).alias("count")) for w in WINDOWS])
    installs = (committed(formulae.select("run_id", "formula_name", "analytics").distinct(), "formulae")
                .withColumn("doc", json_doc("analytics")).where(F.schema_of_variant("doc").startswith("OBJECT"))
                .select("feed", "target", "poll_id", F.inline(windows)))
    found = assets.unionByName(installs).withColumn("problem", count_problem(F.col("count"))).where("problem is not null")
    text = F.when(F.col("problem") == "text", F.try_variant_get("count", "$", "string")).when(F.col("problem") != "missing", F.to_json("count"))
    return found.select("feed", "target", "poll_id", "item", "problem", text.alias("value"))
