-- with: _lineage, _member_snapshots, _member_alerts, _asset_totals, _install_windows
all_alerts AS (
    SELECT * FROM member_alert_rows
    UNION ALL SELECT * FROM release_alert_rows
    UNION ALL SELECT * FROM formula_alert_rows
)
SELECT * FROM all_alerts
WHERE poll_id = (SELECT max(poll_id) FROM poll_runs WHERE status = 'succeeded')
