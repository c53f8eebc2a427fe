-- with: _lineage, _install_windows
SELECT target, poll_id, d_30d, d_90d, d_365d, new_installs FROM install_new
