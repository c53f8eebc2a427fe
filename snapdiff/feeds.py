"""The seven monitored feeds and how each one's records are read.

A membership feed is a set of members per target and poll; its member key
decides who is "the same member" between polls and its label is the name
printed in alerts. The two counter feeds carry numbers instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdiff.functions.json import json_doc, json_string


@dataclass(frozen=True)
class MemberFeed:
    feed: str                          # value of poll_runs.feed
    table: str                         # landed table name
    columns: tuple[str, ...]           # landed columns the key and label need
    key: Callable[[], Column]          # member identity
    label: Callable[[], Column]        # display name


def _login() -> Column:
    return F.col("login")


def _fork_owner_login() -> Column:
    return json_string(json_doc("fork_owner"), "$.login")


def _issue_id() -> Column:
    return F.col("id").cast("string")


def _issue_reporter() -> Column:
    return json_string(json_doc("user"), "$.login")


STARGAZERS = MemberFeed("stargazers", "repo_stargazers", ("login",), _login, _login)
WATCHERS = MemberFeed("watchers", "repo_watchers", ("login",), _login, _login)
# A fork is identified by its owner's login.
FORKS = MemberFeed("forks", "repo_forks", ("fork_owner",), _fork_owner_login, _fork_owner_login)
# An issue is identified by its id; a reporter who renames does not make it new.
ISSUES = MemberFeed("issues", "repo_issues", ("id", "user"), _issue_id, _issue_reporter)
FOLLOWERS = MemberFeed("followers", "org_followers", ("login",), _login, _login)

MEMBER_FEEDS: dict[str, MemberFeed] = {
    f.feed: f for f in (STARGAZERS, WATCHERS, FORKS, ISSUES, FOLLOWERS)
}

RELEASES_TABLE = "repo_releases"
FORMULAE_TABLE = "formula_analytics"

FEED_TABLES = {
    **{f.feed: f.table for f in MEMBER_FEEDS.values()},
    "releases": RELEASES_TABLE,
    "formulae": FORMULAE_TABLE,
}
ALL_FEEDS = tuple(FEED_TABLES)
