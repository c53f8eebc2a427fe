"""Channel digests against a plain packing of the same messages."""

import random

import pyarrow as pa

from snapdiff import jobs
from snapdiff.sinks.digest import POST_CHARS, fill_posts
from tests.landed import Landing


def plain_posts(messages):
    posts = []
    for message in messages:
        for at in range(0, len(message), POST_CHARS):
            piece = message[at:at + POST_CHARS]
            if posts and len(posts[-1]) + 1 + len(piece) <= POST_CHARS:
                posts[-1] += "\n" + piece
            else:
                posts.append(piece)
    return posts


def test_posts_are_filled_across_batches():
    rng = random.Random(4)
    messages = {(c, p): ["é" * rng.choice([1, 40, 999, 1000, 1001, 2000, 2001, 5000]) for _ in range(rng.randrange(1, 30))]
                for c in "ab" for p in (1, 2, 3)}
    rows = [(c, "slack", p, m) for (c, p), group in messages.items() for m in group]
    names = ["channel", "kind", "poll_id", "message"]
    batches = [pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows[i:i + 7]))), names) for i in range(0, len(rows), 7)]
    got = [tuple(row.values()) for batch in fill_posts(iter(batches)) for row in batch.to_pylist()]
    assert got == [(c, "slack", p, i, text) for (c, p), group in messages.items()
                   for i, text in enumerate(plain_posts(group), 1)]


def test_channels_get_the_feeds_they_name(spark, tmp_path):
    land = Landing()
    for feed in ("stargazers", "watchers"):
        land.members(feed, "o/r", 1, ["ann"])
        land.members(feed, "o/r", 2, ["ann", "bob"])
    land.rows["alert_channels"] = [dict(channel=c, kind="slack", url=url) for c, url in
                                   (("all", "x"), ("stars", "x"), ("off", ""), ("none", "x"))]
    land.rows["channel_feeds"] = [dict(rule_id=i, channel=c, feed=f) for i, (c, f) in enumerate(
        [("stars", "stargazers"), ("stars", "stargazers"), ("off", "watchers"), ("none", "forks"), ("gone", "forks")])]
    root = land.write(spark, tmp_path)
    messages = {r.feed: r.message for r in jobs.replay_alerts(spark, root).collect()}
    got = {(r.channel, r.poll_id, r.post_no): r.text for r in jobs.channel_digest(spark, root).collect()}
    assert got == {("all", 2, 1): messages["stargazers"] + "\n" + messages["watchers"],
                   ("stars", 2, 1): messages["stargazers"]}
