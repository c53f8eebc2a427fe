-- with: _lineage, _asset_totals
SELECT * FROM release_alert_rows
