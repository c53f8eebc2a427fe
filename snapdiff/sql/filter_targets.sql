-- with: _lineage, _member_snapshots
SELECT feed, target, poll_id, member_key, label FROM snap
WHERE target IN ('varnholt/varnholt-engine', 'varnholt')
