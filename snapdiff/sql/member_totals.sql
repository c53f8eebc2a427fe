-- with: _lineage, _member_snapshots
SELECT feed, target, poll_id, CAST(total AS BIGINT) AS total FROM sizes
