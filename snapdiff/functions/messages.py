"""Alert identity and message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message templates of the seven monitors. {n}, {target}, {names}, {total} and
# {item} are filled per alert; "[s]" is dropped when n is 1.
TEMPLATES = {
    "stargazers": "⭐ {n} new repo stargazer[s] for {target} ({names})\ntotal stargazers : {total}",
    "watchers": "👀 {n} new repo watcher[s] for {target} ({names})\ntotal repo watchers : {total}",
    "forks": "🍴 {n} new repo fork[s] for {target} ({names})\ntotal repo forks : {total}",
    "issues": "📊 {n} new repo issue[s] for {target} (raised by {names})\ntotal repo issues : {total}",
    "followers": "🙋 {n} new org follower[s] for {target} ({names})\ntotal org followers : {total}",
    "releases": "📦 {n} new GitHub release download[s] for {item}",
    "formulae": "🍺 {n} new homebrew download[s] for {target}",
}

_UNIT_SEPARATOR = "\u001f"


def plural(n: Column) -> Column:
    """'' when n is 1, else 's'."""
    return F.when(n == 1, F.lit("")).otherwise(F.lit("s"))


def alert_text(feed: str, n: Column, target: Column, names: Column | None = None,
               total: Column | None = None, item: Column | None = None) -> Column:
    """Fill the feed's template; each placeholder becomes a column of the concat."""
    template = TEMPLATES[feed]
    values = {
        "n": n.cast("string"),
        "target": target,
        "names": names if names is not None else F.lit(""),
        "total": total.cast("string") if total is not None else F.lit(""),
        "item": item if item is not None else F.lit(""),
    }
    parts: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        plural_at = rest.find("[s]")
        if plural_at != -1 and (start == -1 or plural_at < start):
            parts.append(F.lit(rest[:plural_at]))
            parts.append(plural(n))
            rest = rest[plural_at + 3:]
            continue
        if start == -1:
            parts.append(F.lit(rest))
            break
        end = rest.index("}", start)
        parts.append(F.lit(rest[:start]))
        parts.append(values[rest[start + 1:end]])
        rest = rest[end + 1:]
    return F.concat(*[p for p in parts])


def alert_id(feed: Column, target: Column, poll_id: Column, item: Column) -> Column:
    """Stable identity of an alert: SHA-256 of its key fields.

    The same alert computed again, by a replay, a retried task or a restarted
    stream, gets the same id, so deliveries and writes can be made idempotent.
    """
    return F.sha2(
        F.concat_ws(_UNIT_SEPARATOR, feed, target, poll_id.cast("string"), item), 256
    )
