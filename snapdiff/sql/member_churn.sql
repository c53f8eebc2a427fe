-- with: _lineage, _member_snapshots
arrivals AS (SELECT feed, target, poll_id, count(*) AS n FROM new_rows GROUP BY ALL),
departures AS (
    SELECT p.feed, p.target, p.poll_id, count(*) AS n FROM prev p
    WHERE p.member_key IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM cur c
        WHERE c.feed = p.feed AND c.target = p.target AND c.poll_id = p.poll_id
          AND c.member_key = p.member_key)
    GROUP BY ALL)
SELECT s.feed, s.target, s.poll_id,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_new,
       CAST(coalesce(d.n, 0) AS BIGINT) AS n_departed,
       CAST(s.total AS BIGINT) AS total
FROM sizes s
JOIN lin l ON l.feed = s.feed AND l.target = s.target AND l.poll_id = s.poll_id
LEFT JOIN arrivals a ON a.feed = s.feed AND a.target = s.target AND a.poll_id = s.poll_id
LEFT JOIN departures d ON d.feed = s.feed AND d.target = s.target AND d.poll_id = s.poll_id
WHERE l.prev_poll_id IS NOT NULL
