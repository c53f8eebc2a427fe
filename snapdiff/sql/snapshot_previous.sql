-- with: _lineage, _member_snapshots
SELECT feed, target, poll_id, prev_poll_id, member_key, label FROM prev
