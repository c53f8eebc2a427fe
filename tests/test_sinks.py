"""Outbox routing, delivery receipts with retries, and the alert log."""

import json

from snapdiff import jobs
from snapdiff.functions import safe_int
from tests.landed import Landing


def landing_with_alerts():
    land = Landing()
    land.members("stargazers", "o/r", 1, ["ann"])
    land.members("stargazers", "o/r", 2, ["ann", "bob"])
    land.members("watchers", "o/r", 1, [])
    land.members("watchers", "o/r", 2, ["cy"])
    # Made-up webhook URLs for the test; none is ever contacted.
    land.rows["alert_channels"] = [
        dict(channel="s", kind="slack", url="https://hooks.example.test/s"),
        dict(channel="d", kind="discord", url="https://hooks.example.test/d"),
        dict(channel="off", kind="slack", url=""),
        dict(channel="unset", kind="discord", url=None),
        dict(channel="blank", kind="discord", url="   "),
    ]
    return land


def test_route_pairs_alerts_with_enabled_channels(spark, tmp_path):
    root = landing_with_alerts().write(spark, tmp_path)
    outbox = jobs.route_alerts(spark, root).collect()
    assert sorted((r.feed, r.channel) for r in outbox) == [
        ("stargazers", "blank"), ("stargazers", "d"), ("stargazers", "s"),
        ("watchers", "blank"), ("watchers", "d"), ("watchers", "s")]
    slack = next(r for r in outbox if r.channel == "s" and r.feed == "stargazers")
    assert json.loads(slack.body) == {
        "text": "⭐ 1 new repo stargazer for o/r (bob)\ntotal stargazers : 2",
        "username": "slackbot", "icon_emoji": ":chart_with_upwards_trend:", "mrkdwn": True}
    discord = next(r for r in outbox if r.channel == "d" and r.feed == "watchers")
    assert json.loads(discord.body) == {"content": "👀 1 new repo watcher for o/r (cy)\ntotal repo watchers : 1"}


class FlakyTransport:
    """Fails every post to one URL until ``healed`` is set; records what was posted."""

    def __init__(self, failing_url):
        self.failing_url = failing_url
        self.healed = False

    def __call__(self, url, body):
        if url == self.failing_url and not self.healed:
            return 500, "HTTP 500"
        return 200, None


def test_failed_deliveries_are_retried_and_nothing_is_sent_twice(spark, tmp_path):
    root = landing_with_alerts().write(spark, tmp_path)
    state = str(tmp_path / "delivery")
    transport = FlakyTransport("https://hooks.example.test/d")
    first = jobs.alert_delivery(spark, root, state, transport).collect()
    assert len(first) == 6
    assert sorted((r.channel, r.ok) for r in first if r.channel in ("s", "d")) == [
        ("d", False), ("d", False), ("s", True), ("s", True)]
    transport.healed = True
    receipts = jobs.alert_delivery(spark, root, state, transport).collect()
    assert len(receipts) == 6 + 2  # only the two failed discord posts are retried
    ok = {(r.alert_id, r.channel) for r in receipts if r.ok}
    assert len(ok) == 6
    third = jobs.alert_delivery(spark, root, state, transport).collect()
    assert len(third) == len(receipts)


def test_alert_log_has_one_line_per_alert(spark, tmp_path):
    land = landing_with_alerts()
    land.rows["alert_channels"] = []
    root = land.write(spark, tmp_path)
    lines = sorted(r.line for r in jobs.alert_log(spark, root, str(tmp_path / "log")).collect())
    assert lines == ["⭐ 1 new repo stargazer for o/r (bob) total stargazers : 2",
                     "👀 1 new repo watcher for o/r (cy) total repo watchers : 1"]


def test_safe_int(spark):
    df = spark.createDataFrame([("12",), (" 12 ",), ("3.7",), ("x",), (None,)], "v string")
    assert [r[0] for r in df.select(safe_int(df.v)).collect()] == [12, 12, 0, 0, 0]
