"""Properties of the membership diff on random histories, against a brute-force diff."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapdiff import jobs
from tests.landed import Landing

LOGINS = st.sampled_from(["ann", "bob", "cy", "Dee", "é", None])
POLL = st.lists(LOGINS, max_size=5)
STATUS = st.sampled_from(["succeeded", "succeeded", "succeeded", "failed"])
TARGET_HISTORY = st.lists(st.tuples(STATUS, POLL), min_size=1, max_size=5)


def brute_force_new(history):
    """(target, poll, login) rows that are new, computed directly from the definition."""
    rows = []
    for target, polls in history.items():
        committed = [(i + 1, logins) for i, (status, logins) in enumerate(polls) if status == "succeeded"]
        for (_, before), (poll, now) in zip(committed, committed[1:]):
            rows += [(target, poll, login) for login in now if login is None or login not in before]
    return sorted(rows, key=repr)


def land(history) -> Landing:
    landing = Landing()
    for target, polls in history.items():
        for i, (status, logins) in enumerate(polls):
            landing.members("stargazers", target, i + 1, logins, status=status)
    return landing


def new_of(spark, root):
    return sorted(((r.target, r.poll_id, r.member_key) for r in jobs.new_members(spark, root).collect()),
                  key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.dictionaries(st.sampled_from(["o/a", "o/b", "p/c"]), TARGET_HISTORY, min_size=1, max_size=3))
def test_new_members_match_brute_force(spark, tmp_path_factory, history):
    root = land(history).write(spark, tmp_path_factory.mktemp("prop"))
    assert new_of(spark, root) == brute_force_new(history)


def test_adding_a_target_changes_no_other_alerts(spark, tmp_path):
    history = {"o/a": [("succeeded", ["ann"]), ("succeeded", ["ann", "bob"]), ("succeeded", ["cy"])]}
    alone = jobs.replay_alerts(spark, land(history).write(spark, tmp_path))
    history["o/b"] = [("succeeded", ["bob"]), ("succeeded", ["ann", "bob", "dee"])]
    together = jobs.replay_alerts(spark, land(history).write(spark, tmp_path)).where("target = 'o/a'")
    assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, together.collect()))


def test_an_unchanged_snapshot_gives_nothing(spark, tmp_path):
    history = {"o/a": [("succeeded", ["ann", "bob", "bob"])] * 3}
    root = land(history).write(spark, tmp_path)
    assert jobs.replay_alerts(spark, root).count() == 0
    assert jobs.member_departures(spark, root).count() == 0
    counts = defaultdict(int)
    for r in jobs.member_churn(spark, root).collect():
        counts[(r.n_new, r.n_departed, r.total)] += 1
    assert counts == {(0, 0, 3): 2}


def test_hot_target_with_null_keys_and_a_repeated_key(spark, tmp_path):
    # One target holds most rows: many NULL logins and one login repeated many times.
    hot = [("succeeded", [None] * 40 + ["ann"] * 30 + ["bob"]),
           ("succeeded", [None] * 35 + ["ann"] * 25),
           ("failed", ["cy"] * 10),
           ("succeeded", [None] * 20 + ["ann"] * 5 + ["bob", "cy"])]
    history = {"hot/repo": hot, "o/a": [("succeeded", ["dee"]), ("succeeded", ["dee", "eve"])]}
    root = land(history).write(spark, tmp_path)
    assert new_of(spark, root) == brute_force_new(history)
    alerts = {(r.target, r.poll_id): (r.n_new, r.total) for r in jobs.replay_alerts(spark, root).collect()}
    assert alerts == {("hot/repo", 2): (35, 60), ("hot/repo", 4): (22, 27), ("o/a", 2): (1, 2)}
