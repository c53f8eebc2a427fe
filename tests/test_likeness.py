"""Alike issues over several blocks, and accounts that act together."""

import random

from snapdiff import expected_sql, jobs
from snapdiff.operators import similar_issues, star_groups
from tests.compare import compare


def test_issues_are_compared_across_blocks(spark, data_dir, monkeypatch):
    monkeypatch.setattr(similar_issues, "BLOCK", 2)
    root = f"{data_dir}/odd"
    assert compare(jobs.issue_suggestions(spark, root), expected_sql.sql_for("issue_suggestions"), root) is None


def test_pairs_equal_those_of_a_plain_loop(spark):
    rng = random.Random(4)
    stars = {(f"r{rng.randrange(6)}", f"a{rng.randrange(25)}"): rng.randrange(60) for _ in range(120)}
    logins = sorted({login for _, login in stars})
    wanted = {(a, b) for a in logins for b in logins if a < b and sum(
        abs(stars[r, a] - stars[r, b]) <= 10 for r in {r for r, _ in stars} if (r, a) in stars and (r, b) in stars) >= 2}
    table = spark.createDataFrame([(r, a, at) for (r, a), at in stars.items()], "target string, login string, at long")
    pairs = star_groups.acting_together(table, within=10)
    assert {tuple(row) for row in pairs.collect()} == wanted
    groups = {row.login: row for row in star_groups.star_groups(pairs).collect()}
    assert set(groups) == {login for pair in wanted for login in pair}
    assert all(groups[a].group_login == groups[b].group_login for a, b in wanted)
