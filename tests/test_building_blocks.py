"""Building-block jobs agree with the jobs composed from them."""

from pyspark.sql import functions as F

from snapdiff import jobs


def test_scans_read_whole_tables_with_fixed_columns(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert jobs.scan_stargazers(spark, root).columns == ["run_id", "poll_id", "owner", "repo", "login"]
    assert jobs.scan_issues(spark, root).columns == ["run_id", "poll_id", "owner", "repo", "id", "user"]
    raw = spark.read.parquet(f"{root}/repo_releases.parquet").count()
    assert jobs.scan_releases(spark, root).count() == raw


def test_rollup_agrees_with_member_alerts(spark, data_dir):
    root = f"{data_dir}/odd"
    rollup = {(r.feed, r.target, r.poll_id): r.n_new for r in jobs.new_member_rollup(spark, root).collect()}
    alerts = jobs.replay_alerts(spark, root).where(F.col("item") == "").where(F.col("feed") != "formulae")
    assert {(r.feed, r.target, r.poll_id): r.n_new for r in alerts.collect()} == rollup


def test_gate_is_one_row_per_repository_poll(spark, data_dir):
    root = f"{data_dir}/odd"
    gate = jobs.net_download_gate(spark, root)
    assert gate.count() == gate.select("target", "poll_id").distinct().count()
    open_polls = {(r.target, r.poll_id) for r in gate.where("gate_open").collect()}
    alerted = {(r.target, r.poll_id) for r in jobs.release_download_alerts(spark, root).collect()}
    assert alerted <= open_polls
