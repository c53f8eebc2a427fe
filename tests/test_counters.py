"""Counter feeds: release download deltas and the gate, install windows."""

from snapdiff import jobs
from tests.landed import Landing

URL = "https://example.com/dl/{}"


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_same_file_name_in_several_releases_adds_up(spark, tmp_path):
    land = Landing()
    land.releases("o/r", 1, [[(URL.format("v1/a.zip"), 4)], [(URL.format("v2/a.zip"), 6)]])
    root = land.write(spark, tmp_path)
    assert rows(jobs.asset_download_totals(spark, root), "asset_name", "download_count") == [("a.zip", 10)]


def test_first_seen_asset_is_never_reported(spark, tmp_path):
    land = Landing()
    land.releases("o/r", 1, [[(URL.format("a"), 10)]])
    land.releases("o/r", 2, [[(URL.format("a"), 11), (URL.format("b"), 50)]])
    root = land.write(spark, tmp_path)
    alerts = jobs.release_download_alerts(spark, root).collect()
    assert [(a.item, a.n_new, a.message) for a in alerts] == [
        ("a", 1, "📦 1 new GitHub release download for a")]
    assert rows(jobs.unreported_new_assets(spark, root), "asset_name", "download_count") == [("b", 50)]


def test_gate_adds_negative_deltas(spark, tmp_path):
    land = Landing()
    for poll, counts in enumerate([(10, 10), (13, 5), (13, 5)], start=1):
        land.releases("o/r", poll, [[(URL.format("a"), counts[0]), (URL.format("b"), counts[1])]])
    root = land.write(spark, tmp_path)
    assert jobs.release_download_alerts(spark, root).count() == 0
    deltas = rows(jobs.asset_download_deltas(spark, root), "poll_id", "asset_name", "delta",
                  "net_delta", "gate_open")
    assert deltas == [(2, "a", 3, -2, False), (2, "b", -5, -2, False),
                      (3, "a", 0, 0, False), (3, "b", 0, 0, False)]


def test_open_gate_alerts_only_growth(spark, tmp_path):
    land = Landing()
    land.releases("o/r", 1, [[(URL.format("a"), 10), (URL.format("b"), 10)]])
    land.releases("o/r", 2, [[(URL.format("a"), 15), (URL.format("b"), 8)]])
    alerts = jobs.release_download_alerts(spark, land.write(spark, tmp_path))
    assert rows(alerts, "item", "n_new", "total") == [("a", 5, None)]


def test_odd_asset_documents(spark, tmp_path):
    land = Landing()
    # Made-up malformed listings: empty, NULL, truncated, not an array, odd elements.
    land.releases("o/r", 1, ["[]", None, '[{"browser_download_url": "x/a", "download_count": 1}',
                             '{"browser_download_url": "x/a"}',
                             '[{"browser_download_url": "x/dir/", "download_count": 2},'
                             ' {"browser_download_url": "x/c", "download_count": "3"},'
                             ' {"browser_download_url": 7, "download_count": 4}, 5]'])
    root = land.write(spark, tmp_path)
    exploded = rows(jobs.explode_assets(spark, root), "asset_name", "download_count")
    assert exploded == sorted([("", 2), ("c", None), (None, 4)], key=repr)
    assert rows(jobs.asset_download_totals(spark, root), "asset_name", "download_count") == sorted(
        [("", 2), ("c", None)], key=repr)


def test_largest_window_delta_and_nulls(spark, tmp_path):
    land = Landing()
    land.formula("tool@1.2", 1, (10, 20, 30))
    land.formula("tool@1.2", 2, (9, 22, 31))
    land.formula("tool@1.2", 3, (None, 25, 40))
    root = land.write(spark, tmp_path)
    windows = rows(jobs.install_windows(spark, root), "poll_id", "installs_30d")
    assert windows == [(1, 10), (2, 9), (3, None)]
    deltas = rows(jobs.install_window_deltas(spark, root), "poll_id", "d_30d", "d_90d", "d_365d",
                  "new_installs")
    assert deltas == [(2, -1, 2, 1, 2), (3, None, 3, 9, None)]
    alerts = jobs.formula_install_alerts(spark, root).collect()
    assert [(a.poll_id, a.message) for a in alerts] == [(2, "🍺 2 new homebrew downloads for tool@1.2")]
