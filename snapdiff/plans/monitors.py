"""The seven monitors as lazy plans over landed records and a poll log.

Each function takes the landed tables and the lineage (committed runs with
their neighbours) and returns a DataFrame; nothing runs until an action.
Passing a lineage built with ``same_session=True`` gives the behaviour of a
monitor that takes fresh baselines at every restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapdiff.feeds import FORMULAE_TABLE, MEMBER_FEEDS, RELEASES_TABLE, MemberFeed
from snapdiff.operators import alerts, counters, members
from snapdiff.sources.landed import LandedTables


def member_inputs(tables: LandedTables, feeds: list[str] | None = None) -> dict[MemberFeed, DataFrame]:
    names = feeds or list(MEMBER_FEEDS)
    return {MEMBER_FEEDS[f]: tables.read(MEMBER_FEEDS[f].table) for f in names}


def member_snapshots(tables: LandedTables, runs: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    return members.snapshots(member_inputs(tables, feeds), runs)


def member_alerts(tables: LandedTables, runs: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    inputs = member_inputs(tables, feeds)
    snap = members.snapshots(inputs, runs)
    sizes = members.snapshot_sizes(inputs, runs)
    return alerts.member_alerts(snap, sizes)


def asset_totals(tables: LandedTables, runs: DataFrame) -> DataFrame:
    return counters.asset_totals(counters.explode_assets(tables.read(RELEASES_TABLE), runs))


def asset_elements(tables: LandedTables, runs: DataFrame) -> DataFrame:
    return counters.explode_assets(tables.read(RELEASES_TABLE), runs)


def release_alerts(tables: LandedTables, runs: DataFrame) -> DataFrame:
    return alerts.release_alerts(counters.asset_deltas(asset_elements(tables, runs)))


def install_windows(tables: LandedTables, runs: DataFrame) -> DataFrame:
    return counters.install_windows(tables.read(FORMULAE_TABLE), runs)


def formula_alerts(tables: LandedTables, runs: DataFrame) -> DataFrame:
    return alerts.formula_alerts(counters.install_deltas(install_windows(tables, runs)))


def all_alerts(tables: LandedTables, runs: DataFrame) -> DataFrame:
    """Every alert of the seven monitors over all polls in ``runs``, as one plan."""
    return alerts.union_alerts(
        member_alerts(tables, runs),
        release_alerts(tables, runs),
        formula_alerts(tables, runs),
    )
