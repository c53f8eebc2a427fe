"""Poll durations and star arrival lag."""

from datetime import timedelta

from snapdiff import jobs
from tests.landed import T0, Landing


def test_poll_durations_per_status(spark, tmp_path):
    land = Landing()
    for i, seconds in enumerate([10, 20, 30, 40, 100]):
        land.run("stargazers", "o/r", i + 1)
        land.rows["poll_runs"][-1]["finished_at"] = T0 + timedelta(seconds=seconds)
    land.run("stargazers", "o/r", 6, status="failed")
    land.rows["poll_runs"][-1]["finished_at"] = T0 + timedelta(seconds=5)
    land.run("stargazers", "o/r", 7, status="running")
    land.rows["poll_runs"].append(dict(land.rows["poll_runs"][0]))  # a repeated log line
    rows = {r.status: r for r in jobs.poll_durations(spark, land.write(spark, tmp_path)).collect()}
    assert set(rows) == {"succeeded", "failed"}
    ok = rows["succeeded"]
    assert (ok.n_runs, ok.p50_seconds, ok.p95_seconds, ok.max_seconds) == (5, 30.0, 100.0, 100.0)
    assert rows["failed"].n_runs == 1


def test_star_arrival_lag_skips_baseline_stars(spark, tmp_path):
    land = Landing()
    land.members("stargazers", "o/r", 1, ["ann"])
    land.members("stargazers", "o/r", 2, ["ann", "bob"])
    land.rows["poll_runs"][-1]["started_at"] = T0 + timedelta(minutes=30)
    land.rows["repo_stargazers"][-1]["starred_at"] = T0 + timedelta(minutes=10)
    rows = jobs.star_arrival_lag(spark, land.write(spark, tmp_path)).collect()
    assert [(r.login, r.first_poll_id, r.lag_seconds) for r in rows] == [("bob", 2, 1200.0)]
