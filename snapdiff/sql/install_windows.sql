-- with: _lineage, _install_windows
SELECT target, poll_id, installs_30d, installs_90d, installs_365d FROM installs
