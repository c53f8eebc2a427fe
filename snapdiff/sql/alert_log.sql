-- with: _lineage, _member_snapshots, _member_alerts, _asset_totals, _install_windows
alerts AS (
    SELECT * FROM member_alert_rows
    UNION ALL SELECT * FROM release_alert_rows
    UNION ALL SELECT * FROM formula_alert_rows
)
SELECT feed, target, poll_id, item, replace(message, chr(10), ' ') AS line FROM alerts
