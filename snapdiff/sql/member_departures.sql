-- with: _lineage, _member_snapshots
SELECT p.feed, p.target, p.poll_id, p.member_key, p.label FROM prev p
WHERE p.member_key IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM cur c
    WHERE c.feed = p.feed AND c.target = p.target AND c.poll_id = p.poll_id
      AND c.member_key = p.member_key)
