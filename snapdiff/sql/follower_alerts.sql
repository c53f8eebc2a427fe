-- with: _lineage, _member_snapshots, _member_alerts
SELECT * FROM member_alert_rows WHERE feed = 'followers'
