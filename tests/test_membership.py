"""Membership feeds: who is new, who left, totals and alert text."""

from pyspark.sql import functions as F

from snapdiff import jobs
from snapdiff.operators import health, history, lineage
from snapdiff.plans import monitors
from snapdiff.sources.landed import LandedTables
from tests.landed import Landing


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def alerts_of(spark, tmp_path, landing, job=jobs.replay_alerts):
    return job(spark, landing.write(spark, tmp_path))


def test_baseline_raises_no_alert_and_reports_its_total(spark, tmp_path):
    land = Landing()
    land.members("stargazers", "o/r", 1, ["ann", "bob"])
    root = land.write(spark, tmp_path)
    assert jobs.replay_alerts(spark, root).count() == 0
    report = jobs.monitor_startup(spark, root)
    assert rows(report, "feed", "target", "poll_id", "metric", "value") == [
        ("stargazers", "o/r", 1, "total", 2)]


def test_only_previous_poll_counts_and_returners_are_new(spark, tmp_path):
    land = Landing()
    for poll, logins in enumerate([["ann", "bob"], ["ann"], ["ann", "bob"]], start=1):
        land.members("stargazers", "o/r", poll, logins)
    root = land.write(spark, tmp_path)
    assert rows(jobs.new_members(spark, root), "poll_id", "member_key") == [(3, "bob")]
    assert rows(jobs.member_departures(spark, root), "poll_id", "member_key") == [(2, "bob")]
    assert rows(jobs.returning_members(spark, root), "poll_id", "member_key", "first_poll_id") == [
        (3, "bob", 1)]


def test_repeats_count_twice_and_null_keys_are_always_new(spark, tmp_path):
    land = Landing()
    land.members("stargazers", "o/r", 1, ["ann", None])
    land.members("stargazers", "o/r", 2, ["ann", "bob", "bob", None])
    alerts = alerts_of(spark, tmp_path, land).collect()
    assert len(alerts) == 1
    a = alerts[0]
    assert (a.n_new, a.total) == (3, 4)
    assert a.message == "⭐ 3 new repo stargazers for o/r (bob, bob)\ntotal stargazers : 4"


def test_issue_identity_is_its_id_and_reporters_repeat(spark, tmp_path):
    land = Landing()
    land.issues("o/r", 1, [(1, "ann")])
    land.issues("o/r", 2, [(1, "bob"), (2, "cy"), (3, "cy")])
    a = alerts_of(spark, tmp_path, land).collect()[0]
    assert (a.n_new, a.total) == (2, 3)
    assert a.message == "📊 2 new repo issues for o/r (raised by cy, cy)\ntotal repo issues : 3"


def test_total_can_fall_and_one_member_is_singular(spark, tmp_path):
    land = Landing()
    land.members("watchers", "o/r", 1, ["ann", "bob", "cy"])
    land.members("watchers", "o/r", 2, ["dee"])
    a = alerts_of(spark, tmp_path, land).collect()[0]
    assert a.message == "👀 1 new repo watcher for o/r (dee)\ntotal repo watchers : 1"


def test_names_are_sorted_by_code_point(spark, tmp_path):
    land = Landing()
    land.members("followers", "org", 1, ["ann"])
    land.members("followers", "org", 2, ["ann", "cy", "bob", "Zed", "émile"])
    a = alerts_of(spark, tmp_path, land).collect()[0]
    assert a.message == "🙋 4 new org followers for org (Zed, bob, cy, émile)\ntotal org followers : 5"


def test_fork_owner_login_must_be_a_json_string(spark, tmp_path):
    land = Landing()
    land.members("forks", "o/r", 1, ["ann"])
    run = land.members("forks", "o/r", 2, ["ann"])
    # Made-up odd records: a numeric login, a truncated document and no login at all.
    for text in ['{"login": 5}', '{"login": "bob", "id": 3', '{"id": 4}', "not json"]:
        land.rows["repo_forks"].append(dict(
            run_id=run, poll_id=2, owner="o", repo="r", fork_id=9, fork_owner=text,
            full_name="x/r", created_at=land.rows["repo_forks"][0]["created_at"]))
    root = land.write(spark, tmp_path)
    new = rows(jobs.new_members(spark, root), "member_key")
    assert new == [(None,)] * 4
    a = jobs.fork_alerts(spark, root).collect()[0]
    assert a.message == "🍴 4 new repo forks for o/r ()\ntotal repo forks : 5"


def test_empty_snapshot_counts_zero_and_everyone_is_new_after_it(spark, tmp_path):
    land = Landing()
    land.members("stargazers", "o/r", 1, ["ann"])
    land.members("stargazers", "o/r", 2, [])
    land.members("stargazers", "o/r", 3, ["ann"])
    root = land.write(spark, tmp_path)
    assert rows(jobs.member_totals(spark, root), "poll_id", "total") == [(1, 1), (2, 0), (3, 1)]
    assert rows(jobs.new_members(spark, root), "poll_id", "member_key") == [(3, "ann")]
    churn = rows(jobs.member_churn(spark, root), "poll_id", "n_new", "n_departed", "total")
    assert churn == [(2, 0, 1, 0), (3, 1, 0, 1)]


def test_failed_and_running_polls_are_skipped(spark, tmp_path):
    land = Landing()
    land.members("stargazers", "o/r", 1, ["ann"])
    land.members("stargazers", "o/r", 2, ["ann", "bob"], status="failed")
    land.members("stargazers", "o/r", 3, ["ann", "cy"], status="running")
    land.members("stargazers", "o/r", 4, ["ann"])
    root = land.write(spark, tmp_path)
    assert jobs.replay_alerts(spark, root).count() == 0
    assert rows(jobs.poll_lineage(spark, root), "poll_id", "prev_poll_id") == [(1, None), (4, 1)]
    coverage = jobs.poll_coverage(spark, root).collect()[0]
    assert (coverage.n_succeeded, coverage.n_failed, coverage.n_running, coverage.n_missed) == (2, 1, 1, 2)
    reasons = rows(jobs.quarantine_records(spark, root), "reason")
    assert reasons == [("uncommitted_run",)] * 4


def test_unusable_records_travel_as_counts_and_none_is_lost(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(health, "REPEATED_AT_ONCE", 3)
    land = Landing()
    land.members("stargazers", "o/r", 1, ["ann"] * 7, status="failed")
    land.members("stargazers", "o/r", 2, [None] * 6 + ["ann"])
    land.members("watchers", "o/r", 2, [None])
    unusable = jobs.quarantine_rows(spark, land.write(spark, tmp_path))
    assert rows(unusable, "feed", "run_id", "reason") == [
        *[("stargazers", 1, "uncommitted_run")] * 7, *[("stargazers", 2, "missing_key")] * 6, ("watchers", 3, "missing_key")]
    assert "partial_count" in unusable._jdf.queryExecution().executedPlan().toString()


def test_targets_are_isolated(spark, tmp_path):
    land = Landing()
    land.members("stargazers", "o/a", 1, ["ann"])
    land.members("stargazers", "o/b", 1, ["bob"])
    land.members("stargazers", "o/a", 2, ["ann"])
    land.members("stargazers", "o/b", 2, ["bob", "ann"])
    alerts = alerts_of(spark, tmp_path, land)
    assert rows(alerts, "target", "n_new") == [("o/b", 1)]


def test_restart_rebaseline_hides_changes_across_sessions(spark, tmp_path):
    land = Landing()
    land.members("stargazers", "o/r", 1, ["ann"], session=1)
    land.members("stargazers", "o/r", 2, ["ann", "bob"], session=2)
    land.members("stargazers", "o/r", 3, ["ann", "bob", "cy"], session=2)
    root = land.write(spark, tmp_path)
    assert rows(jobs.replay_alerts(spark, root), "poll_id", "n_new") == [(2, 1), (3, 1)]
    assert rows(jobs.replay_alerts_rebaseline(spark, root), "poll_id", "n_new") == [(3, 1)]


def test_alert_ids_are_stable_and_distinct(spark, tmp_path):
    land = Landing()
    land.members("stargazers", "o/r", 1, ["ann"])
    land.members("stargazers", "o/r", 2, ["ann", "bob"])
    land.members("watchers", "o/r", 1, ["ann"])
    land.members("watchers", "o/r", 2, ["ann", "bob"])
    root = land.write(spark, tmp_path)
    first = rows(jobs.replay_alerts(spark, root), "alert_id", "feed")
    again = rows(jobs.replay_alerts(spark, root), "alert_id", "feed")
    assert first == again and len({a for a, _ in first}) == 2


def test_register_and_watchlist(spark, tmp_path):
    land = Landing()
    land.members("stargazers", "varnholt/varnholt-engine", 1, ["ann", "ann"])
    land.members("stargazers", "varnholt/varnholt-engine", 3, ["ann", "bob"])
    land.members("followers", "varnholt", 1, ["cy"])
    land.members("stargazers", "other/repo", 1, ["dee"])
    root = land.write(spark, tmp_path)
    reg = rows(jobs.member_first_seen(spark, root), "target", "member_key", "first_poll_id",
               "last_poll_id", "n_polls")
    assert ("varnholt/varnholt-engine", "ann", 1, 3, 2) in reg
    watched = jobs.filter_targets(spark, root, ["varnholt", "varnholt"])
    assert rows(watched, "feed", "member_key") == [("followers", "cy")]
    assert jobs.filter_targets(spark, root).where(F.col("target") == "other/repo").count() == 0


def test_stays_are_found_with_one_sort_and_repeats_change_nothing(spark, tmp_path):
    land = Landing()
    for poll, logins in enumerate([["ann", "ann", "bob"], ["ann", None], ["bob"], ["ann", "bob", "bob"]], 1):
        land.members("stargazers", "o/r", poll, logins)
    tables = LandedTables(spark, land.write(spark, tmp_path))
    stays = history.member_stays(monitors.member_snapshots(tables, lineage.lineage(tables.poll_runs)))
    assert rows(stays, "member_key", "from_poll_id", F.coalesce("to_poll_id", F.lit(0))) == [
        ("ann", 1, 2), ("ann", 4, 0), ("bob", 1, 1), ("bob", 3, 0)]
    above_records = stays._jdf.queryExecution().executedPlan().toString().split("Union")[0]
    assert above_records.count("Sort [") == 1
