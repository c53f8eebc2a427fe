-- with: _lineage, _install_windows
SELECT * FROM formula_alert_rows
