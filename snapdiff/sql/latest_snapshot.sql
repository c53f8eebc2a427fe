-- with: _lineage, _member_snapshots
SELECT feed, target, poll_id, member_key, label FROM snap WHERE next_poll_id IS NULL
