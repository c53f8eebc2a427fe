"""Build small landed-table folders for tests, one parquet folder per table."""

from __future__ import annotations

import json
import os
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from snapdiff import schemas

_ARROW = {"LongType": pa.int64(), "StringType": pa.string(), "TimestampType": pa.timestamp("us", tz="UTC")}

T0 = datetime(2026, 9, 14, tzinfo=timezone.utc)


class Landing:
    """Collects rows per table and writes them with the fixed schemas."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = {t: [] for t in schemas.LANDED}
        self._run = 0

    def run(self, feed: str, target: str, poll: int, status: str = "succeeded", session: int = 1) -> int:
        self._run += 1
        self.rows["poll_runs"].append(dict(
            run_id=self._run, session_id=session, poll_id=poll, feed=feed, target=target,
            started_at=T0, finished_at=None if status == "running" else T0, status=status))
        return self._run

    def members(self, feed: str, target: str, poll: int, logins, status="succeeded", session=1):
        """A poll of a login-keyed feed (stargazers, watchers, followers) or forks."""
        run = self.run(feed, target, poll, status, session)
        owner, _, repo = target.partition("/")
        for login in logins:
            if feed == "followers":
                self.rows["org_followers"].append(dict(run_id=run, poll_id=poll, username=target, login=login))
            elif feed == "forks":
                fork_owner = None if login is None else json.dumps({"login": login, "id": 1})
                self.rows["repo_forks"].append(dict(
                    run_id=run, poll_id=poll, owner=owner, repo=repo, fork_id=1,
                    fork_owner=fork_owner, full_name=f"{login}/{repo}", created_at=T0))
            else:
                table = {"stargazers": "repo_stargazers", "watchers": "repo_watchers"}[feed]
                self.rows[table].append(dict(run_id=run, poll_id=poll, owner=owner, repo=repo, login=login))
        return run

    def issues(self, target: str, poll: int, issues, status="succeeded", session=1):
        """``issues`` is a list of (id, reporter login or None)."""
        run = self.run("issues", target, poll, status, session)
        owner, _, repo = target.partition("/")
        for issue_id, login in issues:
            user = None if login is None else json.dumps({"login": login})
            self.rows["repo_issues"].append(dict(
                run_id=run, poll_id=poll, owner=owner, repo=repo, id=issue_id, number=issue_id,
                title="t", state="open", user=user, body=None, created_at=T0))
        return run

    def releases(self, target: str, poll: int, releases, status="succeeded", session=1):
        """``releases`` is a list of assets texts, or of lists of (url, count) pairs."""
        run = self.run("releases", target, poll, status, session)
        owner, _, repo = target.partition("/")
        for i, assets in enumerate(releases):
            if isinstance(assets, list):
                assets = json.dumps([{"browser_download_url": u, "download_count": c} for u, c in assets])
            self.rows["repo_releases"].append(dict(
                run_id=run, poll_id=poll, owner=owner, repo=repo, release_id=i, tag_name=f"v{i}",
                published_at=T0, assets=assets))
        return run

    def formula(self, name: str, poll: int, windows, status="succeeded", session=1):
        """``windows`` is (30d, 90d, 365d) counts; None leaves the window without the name."""
        run = self.run("formulae", name, poll, status, session)
        install = {w: ({} if c is None else {name: c}) for w, c in zip(("30d", "90d", "365d"), windows)}
        self.rows["formula_analytics"].append(dict(
            run_id=run, poll_id=poll, formula_name=name, analytics=json.dumps({"install": install})))
        return run

    def write(self, spark, base) -> str:
        """Write every table as one Parquet file and return the folder."""
        root = f"{base}/landed-{uuid.uuid4().hex[:8]}"
        os.makedirs(root)
        for table, rows in self.rows.items():
            schema = pa.schema([(f.name, _ARROW[type(f.dataType).__name__]) for f in schemas.LANDED[table]])
            pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{root}/{table}.parquet")
        return root
