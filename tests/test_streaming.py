"""Streaming jobs end with the same results as the batch jobs, however input arrives."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from snapdiff import jobs, schemas
from snapdiff.sources.landed import LandedTables
from snapdiff.streaming import alerts as alert_stream
from snapdiff.streaming import ingest as ingest_stream
from tests.landed import _ARROW, Landing


def history() -> Landing:
    """Three targets over six polls, with gaps, failures, a restart and every feed."""
    land = Landing()
    rng = random.Random(7)
    people = ["ann", "bob", "cy", "dee", "eve", None]
    for poll in range(1, 7):
        session = 1 if poll <= 3 else 2
        for target in ["o/a", "o/b", "p/c"]:
            if (poll + len(target)) % 5 == 0:
                continue  # this target skipped this poll
            logins = rng.sample(people, rng.randint(0, 4))
            land.members("stargazers", target, poll, logins, session=session)
            land.members("forks", target, poll, rng.sample(people, 2), session=session)
            land.issues(target, poll, [(i, rng.choice(people)) for i in range(rng.randint(0, 3))],
                        session=session)
            land.releases(target, poll, [[("https://x/v1/a.zip", poll * 3 + rng.randint(-2, 2)),
                                          ("https://x/v1/b.zip", rng.randint(0, 9))]], session=session)
            if poll % 3 == 0:
                land.members("stargazers", target, poll, ["zed"], status="failed", session=session)
        land.members("followers", "o", poll, rng.sample(people[:5], rng.randint(1, 4)), session=session)
        land.formula("tool@1.2", poll, (poll * 5, poll * 9 - rng.randint(0, 20), poll * 20), session=session)
    return land


def _write_chunks(rows, table, folder, chunks, start):
    schema = pa.schema([(f.name, _ARROW[type(f.dataType).__name__]) for f in schemas.LANDED[table]])
    for i, chunk in enumerate(chunks):
        pq.write_table(pa.Table.from_pylist([rows[j] for j in chunk], schema=schema),
                       f"{folder}/part-{start + i:04d}.parquet")


def _arrival_order(n, rng, pieces, repeats=True):
    """Shuffled row indices cut into pieces, optionally with some rows repeated later."""
    order = list(range(n))
    rng.shuffle(order)
    if repeats:
        order += rng.sample(range(n), n // 5)
    size = max(1, -(-len(order) // pieces))
    return [order[i:i + size] for i in range(0, len(order), size)]


def test_stream_alerts_equal_replay_across_restarts(spark, tmp_path):
    land = history()
    root = land.write(spark, tmp_path)
    incoming = tmp_path / "incoming"
    os.makedirs(incoming)
    state = str(tmp_path / "state")
    runs = land.rows["poll_runs"]
    pieces = _arrival_order(len(runs), random.Random(3), 6)
    tables = LandedTables(spark, root)
    for step in range(3):  # three restarts, two files each, one file per batch
        _write_chunks(runs, "poll_runs", incoming, pieces[step * 2:step * 2 + 2], step * 2)
        alert_stream.watch(spark, str(incoming), tables, state, max_files_per_trigger=1).awaitTermination()
    streamed = sorted(tuple(r) for r in alert_stream.read_alerts(spark, tables, state).collect())
    replayed = sorted(tuple(r) for r in jobs.replay_alerts(spark, root).collect())
    assert streamed == replayed and len(replayed) > 10


def test_stream_ingest_equals_batch_ingest_in_any_order(spark, tmp_path):
    land = history()
    root = land.write(spark, tmp_path)
    rng = random.Random(11)
    tables = ["poll_runs", "repo_stargazers", "repo_watchers", "repo_forks", "repo_issues", "org_followers"]
    paths = {}
    pieces = {}
    for table in tables:
        paths[table] = str(tmp_path / "in" / table)
        os.makedirs(paths[table])
        # Repeated poll-log lines are expected; a record file arrives once.
        pieces[table] = _arrival_order(len(land.rows[table]), rng, 3, table == "poll_runs")
    state = str(tmp_path / "state")
    # Poll runs arrive last in the first step, so records wait for their commit.
    for step in range(3):
        for table in tables[1:] + tables[:1]:
            if step < len(pieces[table]):
                _write_chunks(land.rows[table], table, paths[table], [pieces[table][step]], step)
        ingest_stream.watch_ingest(spark, paths, state).awaitTermination()
    streamed = sorted((tuple(r) for r in ingest_stream.read_snapshots(spark, state).collect()), key=repr)
    batch = sorted((tuple(r) for r in jobs.ingest_snapshot_rows(spark, root).collect()), key=repr)
    assert streamed == batch
