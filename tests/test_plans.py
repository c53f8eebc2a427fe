"""Plan checks: Python stays out of the plans, pairs are never enumerated, scans are pruned."""

import re

import pytest

from snapdiff import jobs
from tests.compare import duckdb_rows

PLANNED = [
    "replay_alerts", "new_members", "member_churn", "member_first_seen", "returning_members",
    "asset_download_deltas", "install_window_deltas", "inventory_audit", "inventory_exports",
    "quarantine_records", "poll_coverage", "filter_targets", "approx_distinct_members",
    "route_alerts",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED)
def test_no_python_and_no_pair_enumeration(spark, data_dir, job):
    plan = plan_of(getattr(jobs, job)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES + PAIR_NODES), plan


def test_issue_bodies_are_never_read_by_the_diff(spark, data_dir):
    plan = plan_of(jobs.new_members(spark, f"{data_dir}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    issue_scans = [s for s in schemas if "user:string" in s]
    assert issue_scans and all("body" not in s and "title" not in s for s in issue_scans)


def test_watchlist_filter_reaches_the_poll_log_scan(spark, data_dir):
    plan = plan_of(jobs.filter_targets(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"PushedFilters: \[[^\]]*In\(target", plan), plan


def test_approx_distinct_members_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.feed, r.poll_id): r.n_distinct for r in jobs.approx_distinct_members(spark, root).collect()}
    sql = """
    WITH runs AS (SELECT DISTINCT run_id, poll_id, feed FROM poll_runs WHERE status = 'succeeded'),
    keys AS (
        SELECT 'stargazers' AS feed, run_id, login AS k FROM repo_stargazers
        UNION ALL SELECT 'watchers', run_id, login FROM repo_watchers
        UNION ALL SELECT 'forks', run_id, CASE WHEN json_valid(fork_owner) THEN
            (CASE WHEN json_type(fork_owner, '$.login') = 'VARCHAR'
                  THEN json_extract_string(fork_owner, '$.login') END) END FROM repo_forks
        UNION ALL SELECT 'followers', run_id, login FROM org_followers)
    SELECT r.feed, r.poll_id, count(DISTINCT k.k) FROM runs r LEFT JOIN keys k
      ON k.run_id = r.run_id AND k.feed = r.feed
    WHERE r.feed IN ('stargazers', 'watchers', 'forks', 'followers')
    GROUP BY r.feed, r.poll_id"""
    _, exact = duckdb_rows(sql, root)
    assert len(exact) == len(got)
    for feed, poll, n in exact:
        assert abs(got[(feed, poll)] - n) <= 0.05 * n, (feed, poll, got[(feed, poll)], n)
