-- with: _lineage, _member_snapshots, _asset_totals, _install_windows
SELECT s.feed, s.target, s.poll_id, 'total' AS metric, CAST(s.total AS BIGINT) AS value
FROM sizes s JOIN lin l ON l.feed = s.feed AND l.target = s.target AND l.poll_id = s.poll_id
WHERE l.prev_poll_id IS NULL
UNION ALL
SELECT 'releases', target, poll_id, asset_name, download_count FROM asset_totals WHERE prev_poll_id IS NULL
UNION ALL
SELECT 'formulae', target, poll_id, 'installs_30d', installs_30d FROM installs WHERE prev_poll_id IS NULL
UNION ALL
SELECT 'formulae', target, poll_id, 'installs_90d', installs_90d FROM installs WHERE prev_poll_id IS NULL
UNION ALL
SELECT 'formulae', target, poll_id, 'installs_365d', installs_365d FROM installs WHERE prev_poll_id IS NULL
