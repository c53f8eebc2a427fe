-- with: _lineage, _member_snapshots
SELECT feed, target, member_key, min(poll_id) AS first_poll_id, max(poll_id) AS last_poll_id,
       CAST(count(DISTINCT poll_id) AS BIGINT) AS n_polls
FROM snap WHERE member_key IS NOT NULL
GROUP BY feed, target, member_key
