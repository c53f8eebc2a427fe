"""Jobs: each takes a SparkSession and the folder of landed tables.

These are the entry points a scheduler or a notebook calls. Every job reads
the landed tables under ``root`` (``<root>/<table>.parquet``) and returns a
lazy DataFrame; jobs that keep state write it under the session's shared
checkpoint folder (or a folder passed in) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff import schemas
from snapdiff.feeds import MEMBER_FEEDS
from snapdiff.operators import adoption, community, counters, health, history, inventory, issues, lineage, members, scorecard, similar_issues, star_groups, timing
from snapdiff.plans import cycle, monitors
from snapdiff.session import new_state_dir
from snapdiff.sinks import alert_log as alert_log_sink
from snapdiff.sinks import delivery, digest, payloads
from snapdiff.sinks.snapshot_store import SnapshotStore, new_batch
from snapdiff.sources import landed
from snapdiff.sources.landed import LandedTables
from snapdiff.streaming import alerts as alert_stream
from snapdiff.streaming import ingest as ingest_stream


def _setup(spark: SparkSession, root: str, same_session: bool = False):
    tables = LandedTables(spark, root)
    runs = lineage.lineage(tables.poll_runs, same_session)
    return tables, runs


# ---- poll log -------------------------------------------------------------

def poll_lineage(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Each committed feed, target and poll with the poll it is compared with.

    The polls are appended to the stored polls log (a repeated poll is a
    no-op, an older one is rejected) and the log is read back.
    """
    store = _store(spark, state_dir, "polls")
    runs = lineage.lineage(LandedTables(spark, root).poll_runs)
    return cycle.commit_polls(store, runs).select(*schemas.POLLS.fieldNames())


# ---- membership feeds -----------------------------------------------------

def ingest_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """All membership snapshot records of committed runs, normalised (not written)."""
    tables, runs = _setup(spark, root)
    return monitors.member_snapshots(tables, runs).select(
        "feed", "target", "poll_id", "member_key", "label")


def new_members(spark: SparkSession, root: str) -> DataFrame:
    """Every new member row of the five membership feeds at every non-baseline poll."""
    tables, runs = _setup(spark, root)
    return members.new_rows(monitors.member_snapshots(tables, runs))


def member_departures(spark: SparkSession, root: str) -> DataFrame:
    """Members of the previous snapshot that the current one no longer holds."""
    tables, runs = _setup(spark, root)
    return members.departed_rows(monitors.member_snapshots(tables, runs))


def member_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every committed membership snapshot, baselines and empty ones included."""
    tables, runs = _setup(spark, root)
    return members.snapshot_sizes(monitors.member_inputs(tables), runs).select(
        "feed", "target", "poll_id", "total")


def snapshot_previous(spark: SparkSession, root: str) -> DataFrame:
    """For every non-baseline poll, the previous snapshot relabelled with the current poll."""
    tables, runs = _setup(spark, root)
    return members.previous_rows(monitors.member_snapshots(tables, runs))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Members at each feed and target's latest committed poll, as a restart reads them."""
    tables, runs = _setup(spark, root)
    return members.latest_rows(monitors.member_snapshots(tables, runs))


def _member_alert_job(feed: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        tables, runs = _setup(spark, root)
        return monitors.member_alerts(tables, runs, [feed])
    job.__name__ = f"{feed}_alerts"
    job.__doc__ = f"Alerts of new {feed} per target and poll, with names and the new total."
    return job


stargazer_alerts = _member_alert_job("stargazers")
watcher_alerts = _member_alert_job("watchers")
fork_alerts = _member_alert_job("forks")
issue_alerts = _member_alert_job("issues")
follower_alerts = _member_alert_job("followers")


# ---- counter feeds --------------------------------------------------------

def explode_assets(spark: SparkSession, root: str) -> DataFrame:
    """One row per release asset of committed polls, with file name and count."""
    tables, runs = _setup(spark, root)
    return counters.explode_assets(tables.repo_releases, runs).select(
        "target", "poll_id", "release_id", "asset_name", "download_count")


def asset_download_totals(spark: SparkSession, root: str) -> DataFrame:
    """Downloads per repository, poll and file name, summed across releases."""
    tables, runs = _setup(spark, root)
    return monitors.asset_totals(tables, runs).select(
        "target", "poll_id", "asset_name", "download_count")


def asset_download_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's change since the previous poll, with the repository's net change."""
    tables, runs = _setup(spark, root)
    return counters.asset_deltas(monitors.asset_elements(tables, runs))


def unreported_new_assets(spark: SparkSession, root: str) -> DataFrame:
    """Asset names new at a poll, whose first downloads release alerts never report."""
    tables, runs = _setup(spark, root)
    return counters.first_seen_assets(monitors.asset_elements(tables, runs))


def install_windows(spark: SparkSession, root: str) -> DataFrame:
    """A formula's 30, 90 and 365 day install counts at every committed poll."""
    tables, runs = _setup(spark, root)
    return monitors.install_windows(tables, runs).select(
        "target", "poll_id", "installs_30d", "installs_90d", "installs_365d")


def install_window_deltas(spark: SparkSession, root: str) -> DataFrame:
    """The three window changes since the previous poll and the largest of them."""
    tables, runs = _setup(spark, root)
    return counters.install_deltas(monitors.install_windows(tables, runs))


def release_download_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per grown asset name, sent only when the repository's net change is positive."""
    tables, runs = _setup(spark, root)
    return monitors.release_alerts(tables, runs)


def formula_install_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per formula poll whose largest window increase is positive."""
    tables, runs = _setup(spark, root)
    return monitors.formula_alerts(tables, runs)


# ---- replays --------------------------------------------------------------

def replay_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert of all seven monitors over the whole stored history, in one job."""
    tables, runs = _setup(spark, root)
    return monitors.all_alerts(tables, runs)


def replay_alerts_rebaseline(spark: SparkSession, root: str) -> DataFrame:
    """As replay_alerts, but every monitor restart takes fresh baselines."""
    tables, runs = _setup(spark, root, same_session=True)
    return monitors.all_alerts(tables, runs)


# ---- member history -------------------------------------------------------

def member_churn(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals, departures and total per target and non-baseline poll of each membership feed."""
    tables, runs = _setup(spark, root)
    inputs = monitors.member_inputs(tables)
    return history.member_churn(members.snapshots(inputs, runs), members.snapshot_sizes(inputs, runs))


def returning_members(spark: SparkSession, root: str) -> DataFrame:
    """Members announced as new who had been members at an earlier poll."""
    tables, runs = _setup(spark, root)
    return history.returning_members(monitors.member_snapshots(tables, runs))


def member_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """The all-time member register: first and last poll seen and number of polls."""
    tables, runs = _setup(spark, root)
    return history.member_register(monitors.member_snapshots(tables, runs))


def membership_history(spark: SparkSession, root: str) -> DataFrame:
    """Write all snapshots as one row per unbroken stay, and check that they give every snapshot back."""
    tables, runs = _setup(spark, root)
    runs = runs.where(F.col("feed").isin(*MEMBER_FEEDS))
    snap = monitors.member_snapshots(tables, runs)
    path = f"{new_state_dir(spark, 'membership-history')}/stays"
    history.member_stays(snap).write.parquet(path)
    stays = spark.read.parquet(path)
    if not history.rebuild_faults(stays, snap, runs).isEmpty():
        raise RuntimeError(f"the stays in {path} do not give back every snapshot")
    return stays


def issue_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Issues opened, reopened, closed, removed and open at every compared poll."""
    tables, runs = _setup(spark, root)
    return issues.issue_backlog(tables.repo_issues, runs)


def account_engagement(spark: SparkSession, root: str) -> DataFrame:
    """What each account stars, watches, forks, reports and follows across all watched projects."""
    tables, runs = _setup(spark, root)
    return community.account_engagement(members.latest_rows(monitors.member_snapshots(tables, runs)))


def related_repositories(spark: SparkSession, root: str) -> DataFrame:
    """The ten repositories whose stargazers overlap most with each repository's own."""
    tables, runs = _setup(spark, root)
    return community.related_repositories(members.latest_rows(monitors.member_snapshots(tables, runs, ["stargazers"])))


def issue_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For each open issue, the three earlier ones of its repository that are most alike, as possible duplicates."""
    tables, runs = _setup(spark, root)
    latest = runs.where("feed = 'issues' and next_poll_id is null").select("run_id", "target")
    text = F.concat_ws(" ", "title", F.coalesce("body", F.lit("")))
    listed = (tables.repo_issues.join(latest, "run_id").select("target", "id", text.alias("text"), (F.col("state") == "open").alias("is_open"))
              .dropDuplicates(["target", "id"]))
    return similar_issues.similar_issues(listed)


def suspicious_stargazers(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that star the same repositories within a day of each other, again and again."""
    tables, runs = _setup(spark, root)
    return star_groups.star_groups(star_groups.acting_together(star_groups.star_times(tables.repo_stargazers, runs)))


APPROX_FEEDS = ["stargazers", "watchers", "forks", "followers"]


def approx_distinct_members(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per feed and poll, across all watched targets."""
    tables, runs = _setup(spark, root)
    snap = monitors.member_snapshots(tables, runs, APPROX_FEEDS)
    return history.approx_distinct_members(snap, runs, APPROX_FEEDS)


WATCHLIST = ["varnholt/varnholt-engine", "varnholt"]


def filter_targets(spark: SparkSession, root: str, watchlist: list[str] | None = None) -> DataFrame:
    """Normalised snapshot records of the targets on a watchlist only, told by their runs."""
    targets = sorted(set(watchlist if watchlist is not None else WATCHLIST))
    tables, runs = _setup(spark, root)
    watched = members.for_targets(runs, targets)
    return monitors.member_snapshots(tables.for_runs(watched), watched).select(
        "feed", "target", "poll_id", "member_key", "label")


# ---- poller health --------------------------------------------------------

def poll_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Runs by status, committed range and missed polls per feed and target."""
    return health.poll_coverage(LandedTables(spark, root).poll_runs)


def quarantine_records(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Write the landed records that the monitors cannot use, with the first reason that applies, and read them back."""
    path = f"{state_dir or new_state_dir(spark, 'quarantine')}/quarantine/batch={new_batch()}"
    quarantine_rows(spark, root).write.parquet(path)
    return spark.read.parquet(path).select("feed", "run_id", "reason")


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed records the monitors cannot use (not written)."""
    tables = LandedTables(spark, root)
    records = {feed: tables.read(table) for feed, (table, _, _) in health.RECORD_CHECKS.items()}
    return health.quarantine(records, tables.poll_runs)


def invalid_counts(spark: SparkSession, root: str) -> DataFrame:
    """Download and install counts that aren't whole numbers, which explain low totals and missing alerts."""
    tables, runs = _setup(spark, root)
    return health.invalid_counts(tables.repo_releases, tables.formula_analytics, runs)


# ---- growth ---------------------------------------------------------------

def star_history(spark: SparkSession, root: str) -> DataFrame:
    """Each repository's stars day by day since its first one, long before monitoring began."""
    tables, runs = _setup(spark, root)
    return adoption.star_history(tables.repo_stargazers, runs)


def release_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Downloads of each release and its share of the repository's new downloads."""
    tables, runs = _setup(spark, root)
    return adoption.release_adoption(tables.repo_releases, runs)


# ---- cloud inventory ------------------------------------------------------

def resources_normalised(spark: SparkSession, root: str) -> DataFrame:
    """The six resource listings as one table with a common identity."""
    return inventory.normalise_resources(LandedTables(spark, root).cloud_resources)


def resource_exists(spark: SparkSession, root: str) -> DataFrame:
    """Preflight: listed resources per expected identity; exactly one passes."""
    t = LandedTables(spark, root)
    return inventory.resource_exists(t.expected_resources, t.cloud_resources)


def resource_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Post-deploy: matches that also have the required properties; exactly one passes."""
    t = LandedTables(spark, root)
    return inventory.resource_conformance(t.expected_resources, t.cloud_resources)


def inventory_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each expected resource as missing, drifted or conforming."""
    t = LandedTables(spark, root)
    return inventory.audit(t.expected_resources, t.cloud_resources)


def unmanaged_resources(spark: SparkSession, root: str) -> DataFrame:
    """Deployed resources that no expected resource declares."""
    t = LandedTables(spark, root)
    return inventory.unmanaged(t.expected_resources, t.cloud_resources)


def inventory_exports(spark: SparkSession, root: str) -> DataFrame:
    """Each workspace's customer id and shared key, and each storage account's first key."""
    t = LandedTables(spark, root)
    return inventory.exports(t.expected_resources, t.cloud_resources, t.cloud_keys)


# ---- alert sinks ----------------------------------------------------------

def route_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The outbox: every replayed alert with every enabled channel and its webhook body."""
    tables, runs = _setup(spark, root)
    outbox = payloads.route(monitors.all_alerts(tables, runs), tables.alert_channels)
    return outbox.drop("alert_id")


def repo_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Each watched repository's latest counts on one row, with the growth since its first poll."""
    tables, runs = _setup(spark, root)
    return scorecard.repo_scorecard(tables, runs)


def channel_digest(spark: SparkSession, root: str) -> DataFrame:
    """One digest per channel and poll with the feeds it subscribes to, cut into posts."""
    tables, runs = _setup(spark, root)
    return digest.digests(monitors.all_alerts(tables, runs), tables.alert_channels, tables.channel_feeds)


def alert_log(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Write every replayed alert to the alert log as one line and read the log back."""
    tables, runs = _setup(spark, root)
    path = f"{state_dir or new_state_dir(spark, 'alert-log')}/alert_log/batch={new_batch()}"
    alert_log_sink.write_alert_log(monitors.all_alerts(tables, runs), path)
    return alert_log_sink.read_alert_log(spark, path)


def alert_delivery(spark: SparkSession, root: str, state_dir: str | None = None,
                   transport=None) -> DataFrame:
    """Post the outbox (a dry run unless a transport is given) and return the receipts."""
    tables, runs = _setup(spark, root)
    outbox = payloads.route(monitors.all_alerts(tables, runs), tables.alert_channels)
    path = f"{state_dir or new_state_dir(spark, 'alert-delivery')}/receipts"
    return delivery.deliver(outbox, transport or delivery.DryRunTransport(), path)


# ---- stateful monitor -----------------------------------------------------

def _store(spark: SparkSession, state_dir: str | None, name: str) -> SnapshotStore:
    return SnapshotStore(spark, state_dir or new_state_dir(spark, name))


def ingest_snapshots(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Land the five membership feeds as one snapshot table partitioned by feed and poll.

    Records of runs that did not succeed are left out, unusable records are
    written to the quarantine table, and one polls-log row is appended per
    committed feed, target and poll. Returns the stored snapshot table.
    """
    store = _store(spark, state_dir, "snapshots")
    tables, runs = _setup(spark, root)
    # Merge joined: records take so little room in their files that Spark would broadcast millions of them.
    member_runs = runs.where(F.col("feed").isin(*MEMBER_FEEDS)).hint("merge")
    batch = new_batch()
    store.write_members(monitors.member_snapshots(tables, member_runs), batch)
    quarantine_rows(spark, root).write.parquet(f"{store.path('quarantine')}/batch={batch}")
    store.commit(member_runs, batch)
    return store.read_members()


def monitor_startup(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """First start: store each feed and target's first committed poll as its baseline.

    Writes the baseline snapshots and a polls-log row without a previous
    poll, logs the starting values and returns them; sends no alert.
    """
    store = _store(spark, state_dir, "monitor")
    tables, runs = _setup(spark, root)
    baselines = runs.where(F.col("prev_poll_id").isNull())
    cycle.advance(store, tables, baselines, alert=False)
    report = cycle.startup_report(store, store.read_polls().where(F.col("prev_poll_id").isNull()))
    path = f"{store.path('startup_report')}/batch={new_batch()}"
    report.write.parquet(path)
    return spark.read.parquet(path).select("feed", "target", "poll_id", "metric", "value")


def latest_committed_poll(poll_runs: DataFrame) -> int | None:
    row = poll_runs.where(F.col("status") == "succeeded").agg(F.max("poll_id")).first()
    return row[0]


def monitor_poll(spark: SparkSession, root: str, state_dir: str | None = None,
                 transport=None) -> DataFrame:
    """One monitoring cycle at the latest committed poll P.

    The store is first brought up to date with every earlier committed poll
    (the state earlier cycles left behind); then poll P is staged, compared
    with the stored previous snapshots, alerted, committed, delivered and
    logged. Returns poll P's alerts as written.
    """
    store = _store(spark, state_dir, "monitor")
    tables, runs = _setup(spark, root)
    p = latest_committed_poll(tables.poll_runs)
    if p is None:
        return spark.createDataFrame([], schemas.ALERTS)
    cycle.advance(store, tables, runs, F.col("poll_id") < p, alert=False)
    cycle.advance(store, tables, runs, F.col("poll_id") == p,
                  channels=tables.alert_channels, transport=transport)
    return store.read_alerts().where(F.col("poll_id") == p)


def resume_point(poll_runs: DataFrame) -> int | None:
    """One less than the first poll of the latest monitor session."""
    last_session = poll_runs.agg(F.max("session_id")).first()[0]
    first = poll_runs.where(F.col("session_id") == last_session).agg(F.min("poll_id")).first()[0]
    return None if first is None else first - 1


def monitor_resume(spark: SparkSession, root: str, state_dir: str | None = None,
                   transport=None) -> DataFrame:
    """Restart after a stop: continue from the stored state instead of new baselines.

    The store holds the state up to K, the last poll before the latest
    session began; the cycle then reports every poll after K once, comparing
    the first of them with the last stored poll, and advances the state.
    """
    store = _store(spark, state_dir, "monitor")
    tables, runs = _setup(spark, root)
    k = resume_point(tables.poll_runs)
    if k is None:
        return spark.createDataFrame([], schemas.ALERTS)
    cycle.advance(store, tables, runs, F.col("poll_id") <= k, alert=False)
    cycle.advance(store, tables, runs, F.col("poll_id") > k,
                  channels=tables.alert_channels, transport=transport)
    return store.read_alerts().where(F.col("poll_id") > k)


def _cycles(runs: DataFrame, cycle_of: Column) -> list[int]:
    """The numbers of the cycles that have a committed run, in order."""
    return [row[0] for row in runs.select(cycle_of.alias("cycle")).distinct().orderBy("cycle").collect()]


def monitor_log(spark: SparkSession, root: str, state_dir: str | None = None, polls_per_cycle: int = 12) -> DataFrame:
    """The service's log through crashes: a drill in which every cycle stops after its first post and starts again.

    Returns a line for each starting value, each alert and each formula poll whose
    increase is unknown. Nothing is really sent.
    """
    store = _store(spark, state_dir, "monitor")
    tables, runs = _setup(spark, root)
    cycle_of = F.ceil(F.col("poll_id") / polls_per_cycle)
    for number in _cycles(runs, cycle_of):
        for transport in (delivery.BreaksAfterFirstPost(), delivery.AcceptAll()):
            try:
                cycle.advance(store, tables, runs, cycle_of == number, channels=tables.alert_channels, transport=transport)
            except Exception as exc:
                if delivery.DRILL not in str(exc):
                    raise
    return store.read_log()


def store_compaction(spark: SparkSession, root: str, state_dir: str | None = None, polls_per_cycle: int = 12) -> DataFrame:
    """Build the snapshot store cycle by cycle, merge its batches into few files and report what it holds."""
    store = _store(spark, state_dir, "monitor")
    tables, runs = _setup(spark, root)
    cycle_of = F.ceil(F.col("poll_id") / polls_per_cycle)
    for number in _cycles(runs, cycle_of):
        cycle.advance(store, tables, runs, cycle_of == number)
    store.compact()
    return cycle.snapshot_contents(store)


def monitor_schedule(spark: SparkSession, root: str, state_dir: str | None = None,
                     polls_per_cycle: int = 12, outage: int = 2) -> DataFrame:
    """A drill of the monitor in service: cycle after cycle on one store, with an outage of Slack.

    Each cycle handles the next ``polls_per_cycle`` poll numbers and then posts
    every alert still owed. Nothing is really sent; posts to Slack fail in cycle
    ``outage``. Returns every alert with the cycle that found it and the one in
    which the last enabled channel received it (NULL if none did).
    """
    store = _store(spark, state_dir, "monitor")
    tables, runs = _setup(spark, root)
    cycle_of = F.ceil(F.col("poll_id") / polls_per_cycle)
    for number in _cycles(runs, cycle_of):
        cycle.advance(store, tables, runs, cycle_of == number, channels=tables.alert_channels,
                      transport=delivery.SlackOutage() if number == outage else delivery.AcceptAll(), label=str(number))
    alerts = store.read_alerts().withColumn("cycle", cycle_of)
    n_channels = payloads.enabled_channels(tables.alert_channels).select("channel").distinct().count()
    if not n_channels or store.committed().isEmpty():
        return alerts.withColumn("delivered_cycle", F.lit(None).cast("bigint"))
    received = (delivery.delivered_by(spark, store.path("receipts"))
                .groupBy("alert_id", "channel").agg(F.min(F.split_part("attempt", F.lit("-"), F.lit(-1)).cast("bigint")).alias("cycle"))
                .groupBy("alert_id").agg(F.count("*").alias("n"), F.max("cycle").alias("delivered_cycle"))
                .where(F.col("n") == n_channels).drop("n"))
    return alerts.join(received, "alert_id", "left")


# ---- streaming ------------------------------------------------------------

def _stream_path(root: str, table: str) -> str:
    # A glob lets a single landed file be read as a file stream; in a
    # deployment the path is the folder where the table's files land.
    return f"{root.rstrip('/')}/{table}.parquet*"


def stream_alerts(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Alert continuously as poll runs arrive; runs until the input is consumed, then reads the alerts."""
    state = state_dir or new_state_dir(spark, "stream-alerts")
    tables = LandedTables(spark, root)
    query = alert_stream.watch(spark, _stream_path(root, "poll_runs"), tables, state)
    query.awaitTermination()
    return alert_stream.read_alerts(spark, tables, state)


def stream_ingest_snapshots(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Keep the snapshot table current from streams of records and poll runs; returns the table."""
    state = state_dir or new_state_dir(spark, "stream-ingest")
    tables = ["poll_runs", *[f.table for f in MEMBER_FEEDS.values()]]
    query = ingest_stream.watch_ingest(spark, {t: _stream_path(root, t) for t in tables}, state)
    query.awaitTermination()
    return ingest_stream.read_snapshots(spark, state)


# ---- timing ---------------------------------------------------------------

def poll_durations(spark: SparkSession, root: str) -> DataFrame:
    """Median, 95th percentile and longest run time per feed, target and run status."""
    return timing.poll_durations(LandedTables(spark, root).poll_runs)


def star_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """How long after a star was given the monitor first listed it, per repository and login."""
    tables = LandedTables(spark, root)
    runs = lineage.lineage(tables.poll_runs, extra=("started_at",))
    return timing.star_arrival_lag(tables.repo_stargazers, runs)


# ---- building blocks ------------------------------------------------------

def _scan_job(table: str, scan):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return scan(spark, f"{root.rstrip('/')}/{table}.parquet")
    job.__name__ = scan.__name__
    job.__doc__ = scan.__doc__
    return job


scan_stargazers = _scan_job("repo_stargazers", landed.scan_stargazers)
scan_watchers = _scan_job("repo_watchers", landed.scan_watchers)
scan_forks = _scan_job("repo_forks", landed.scan_forks)
scan_issues = _scan_job("repo_issues", landed.scan_issues)
scan_followers = _scan_job("org_followers", landed.scan_followers)
scan_releases = _scan_job("repo_releases", landed.scan_releases)
scan_formulae = _scan_job("formula_analytics", landed.scan_formulae)


def project_members(spark: SparkSession, root: str) -> DataFrame:
    """Every committed membership record reduced to its member key and display label."""
    return ingest_snapshot_rows(spark, root)


def new_member_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, target and compared poll with new members: how many, and their sorted names."""
    tables, runs = _setup(spark, root)
    snap = monitors.member_snapshots(tables, runs)
    return members.name_rollup(members.new_label_counts(snap), members.KEY)


def net_download_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per repository and compared poll: the net download change and whether alerts may go out."""
    return asset_download_deltas(spark, root).select(
        "target", "poll_id", "net_delta", "gate_open").distinct()
