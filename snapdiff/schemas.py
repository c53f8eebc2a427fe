"""Fixed schemas for every table snapdiff reads or writes.

Landed records are always read with these schemas, never inferred: an empty
poll leaves no file to infer from, and inference would scan the data twice.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, T = StringType(), LongType(), TimestampType()

POLL_RUNS = _schema(
    ("run_id", L), ("session_id", L), ("poll_id", L), ("feed", S), ("target", S),
    ("started_at", T), ("finished_at", T), ("status", S),
)
REPO_STARGAZERS = _schema(
    ("run_id", L), ("poll_id", L), ("owner", S), ("repo", S), ("login", S), ("starred_at", T),
)
REPO_WATCHERS = _schema(("run_id", L), ("poll_id", L), ("owner", S), ("repo", S), ("login", S))
REPO_FORKS = _schema(
    ("run_id", L), ("poll_id", L), ("owner", S), ("repo", S), ("fork_id", L),
    ("fork_owner", S), ("full_name", S), ("created_at", T),
)
REPO_ISSUES = _schema(
    ("run_id", L), ("poll_id", L), ("owner", S), ("repo", S), ("id", L), ("number", L),
    ("title", S), ("state", S), ("user", S), ("body", S), ("created_at", T),
)
ORG_FOLLOWERS = _schema(("run_id", L), ("poll_id", L), ("username", S), ("login", S))
REPO_RELEASES = _schema(
    ("run_id", L), ("poll_id", L), ("owner", S), ("repo", S), ("release_id", L),
    ("tag_name", S), ("published_at", T), ("assets", S),
)
FORMULA_ANALYTICS = _schema(("run_id", L), ("poll_id", L), ("formula_name", S), ("analytics", S))

CLOUD_RESOURCES = _schema(
    ("listing_id", L), ("relation", S), ("subscription_id", S), ("resource_group", S),
    ("name", S), ("account_name", S), ("location", S), ("kind", S), ("sku", S),
    ("properties", S),
)
CLOUD_KEYS = _schema(
    ("key_id", L), ("relation", S), ("subscription_id", S), ("resource_group", S),
    ("name", S), ("keys", S), ("primary_shared_key", S),
)
EXPECTED_RESOURCES = _schema(
    ("expected_id", L), ("kind", S), ("subscription_id", S), ("resource_group", S),
    ("name", S), ("account_name", S), ("location", S), ("storage_kind", S),
)
ALERT_CHANNELS = _schema(("channel", S), ("kind", S), ("url", S))
CHANNEL_FEEDS = _schema(("rule_id", L), ("channel", S), ("feed", S))

# Landed tables by name.
LANDED = {
    "poll_runs": POLL_RUNS,
    "repo_stargazers": REPO_STARGAZERS,
    "repo_watchers": REPO_WATCHERS,
    "repo_forks": REPO_FORKS,
    "repo_issues": REPO_ISSUES,
    "org_followers": ORG_FOLLOWERS,
    "repo_releases": REPO_RELEASES,
    "formula_analytics": FORMULA_ANALYTICS,
    "cloud_resources": CLOUD_RESOURCES,
    "cloud_keys": CLOUD_KEYS,
    "expected_resources": EXPECTED_RESOURCES,
    "alert_channels": ALERT_CHANNELS,
    "channel_feeds": CHANNEL_FEEDS,
}

# Tables snapdiff writes.
POLLS = _schema(
    ("feed", S), ("target", S), ("poll_id", L), ("prev_poll_id", L), ("session_id", L),
)
MEMBERS = _schema(
    ("feed", S), ("target", S), ("poll_id", L), ("member_key", S), ("label", S),
)
LOG = _schema(("feed", S), ("target", S), ("poll_id", L), ("level", S), ("line", S))
OWED = _schema(("alert_id", S), ("channel", S), ("body", S))
SENT = _schema(("ended_at", T))
MERGES = _schema(("files_before", L), ("files_after", L))
ASSETS = _schema(("target", S), ("poll_id", L), ("asset_name", S), ("download_count", L))
INSTALLS = _schema(
    ("target", S), ("poll_id", L), ("installs_30d", L), ("installs_90d", L), ("installs_365d", L),
)
ALERTS = _schema(
    ("alert_id", S), ("feed", S), ("target", S), ("poll_id", L), ("item", S),
    ("n_new", L), ("total", L), ("message", S),
)
RECEIPTS = StructType([
    StructField("alert_id", StringType(), True),
    StructField("channel", StringType(), True),
    StructField("ok", BooleanType(), True),
    StructField("status", IntegerType(), True),
    StructField("error", StringType(), True),
])
APPROX_DISTINCT = _schema(("feed", S), ("poll_id", L), ("n_distinct", DoubleType()))
