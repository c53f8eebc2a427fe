-- with: _lineage, _member_snapshots
SELECT DISTINCT n.feed, n.target, n.poll_id, n.member_key,
       (SELECT min(s.poll_id) FROM snap s
        WHERE s.feed = n.feed AND s.target = n.target AND s.member_key = n.member_key
          AND s.poll_id < n.poll_id) AS first_poll_id
FROM new_rows n
WHERE n.member_key IS NOT NULL AND EXISTS (
    SELECT 1 FROM snap s
    WHERE s.feed = n.feed AND s.target = n.target AND s.member_key = n.member_key
      AND s.poll_id < n.poll_id)
