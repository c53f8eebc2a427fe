"""The monitor cycle over the snapshot store."""

import pytest
from pyspark.sql import functions as F

from snapdiff import jobs
from snapdiff.operators import lineage
from tests.landed import Landing


def landing():
    land = Landing()
    for poll, logins in enumerate([["ann"], ["ann", "bob"], ["bob", "cy"], ["cy", "dee", "ann"]], 1):
        land.members("stargazers", "o/r", poll, logins, session=1 if poll < 3 else 2)
    land.members("watchers", "o/r", 2, ["eve"])
    land.members("watchers", "o/r", 4, ["eve", "fay"], session=2)
    return land


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_resume_reports_changes_made_while_down(spark, tmp_path):
    root = landing().write(spark, tmp_path)
    resumed = sorted_rows(jobs.monitor_resume(spark, root, str(tmp_path / "state")))
    expected = sorted_rows(jobs.replay_alerts(spark, root).where(F.col("poll_id") > 2))
    assert resumed == expected
    assert sorted(r[3] for r in resumed) == [3, 4, 4]


def test_polls_log_append_is_idempotent(spark, tmp_path):
    root = landing().write(spark, tmp_path)
    state = str(tmp_path / "polls")
    first = sorted_rows(jobs.poll_lineage(spark, root, state))
    assert sorted_rows(jobs.poll_lineage(spark, root, state)) == first
    assert [r[2:4] for r in first if r[0] == "watchers"] == [(2, None), (4, 2)]


def test_a_poll_written_again_as_empty_has_no_members(spark, tmp_path):
    state = str(tmp_path / "state")
    for names in (["ann", "bob"], []):
        land = Landing()
        land.members("stargazers", "o/a", 1, names)
        land.members("stargazers", "o/b", 1, ["cy"])
        stored = sorted_rows(jobs.ingest_snapshots(spark, land.write(spark, tmp_path), state))
        assert [row[3] for row in stored] == [*names, "cy"]


def feeds_of_every_kind():
    """Five polls of all kinds of feeds; one record names another poll and owner than its run."""
    land = landing()
    for poll in (1, 2, 3, 4):
        land.releases("o/r", poll, [[("https://x/v1/a.zip", poll * 3)]])
        land.formula("tool", poll, (poll * 5, poll * 9, None if poll == 3 else poll * 20))
    stray = next(r for r in land.rows["repo_stargazers"] if r["login"] == "dee")
    stray.update(poll_id=1, owner="someone", repo="else")
    return land


def test_records_belong_to_their_run_whatever_else_they_name(spark, tmp_path):
    root = feeds_of_every_kind().write(spark, tmp_path)
    replayed = sorted_rows(jobs.replay_alerts(spark, root))
    assert any("dee" in r[7] for r in replayed)
    assert sorted_rows(jobs.monitor_poll(spark, root)) == [r for r in replayed if r[3] == 4]
    assert sorted_rows(jobs.stream_alerts(spark, root)) == replayed
    watched = sorted(tuple(r) for r in jobs.filter_targets(spark, root, ["o/r"]).collect())
    assert watched == sorted(tuple(r) for r in jobs.ingest_snapshot_rows(spark, root).where("target = 'o/r'").collect())


def test_stored_records_are_read_without_a_shuffle(spark, tmp_path):
    root, state = landing().write(spark, tmp_path), str(tmp_path / "state")
    rows = jobs.ingest_snapshots(spark, root, state)
    assert sorted_rows(rows) == sorted_rows(jobs.ingest_snapshot_rows(spark, root))
    assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    # Written again, each poll still counts once.
    assert sorted_rows(jobs.ingest_snapshots(spark, root, state)) == sorted_rows(rows)


def test_merged_snapshots_are_counted_without_broadcasts(spark, tmp_path):
    contents = jobs.store_compaction(spark, landing().write(spark, tmp_path))
    assert "Broadcast" not in contents._jdf.queryExecution().executedPlan().toString()
