-- with: _lineage
states AS (
    SELECT l.target, l.poll_id, i.id, bool_or(coalesce(i.state = 'open', false)) AS is_open
    FROM repo_issues i JOIN lin l ON l.run_id = i.run_id AND l.feed = 'issues' GROUP BY ALL),
polls AS (SELECT target, poll_id, prev_poll_id FROM lin WHERE feed = 'issues' AND prev_poll_id IS NOT NULL),
cur AS (SELECT p.target, p.poll_id, s.id, s.is_open FROM polls p JOIN states s USING (target, poll_id)),
prev AS (
    SELECT p.target, p.poll_id, s.id, s.is_open
    FROM polls p JOIN states s ON s.target = p.target AND s.poll_id = p.prev_poll_id),
changes AS (
    SELECT target, poll_id, cur.is_open AS is_open, prev.is_open AS was_open
    FROM cur FULL JOIN prev USING (target, poll_id, id))
SELECT target, poll_id,
       count(*) FILTER (is_open AND was_open IS NULL) AS n_opened,
       count(*) FILTER (is_open AND NOT was_open) AS n_reopened,
       count(*) FILTER (NOT is_open AND was_open) AS n_closed,
       count(*) FILTER (is_open IS NULL AND was_open) AS n_removed,
       count(*) FILTER (is_open) AS n_open
FROM polls LEFT JOIN changes USING (target, poll_id) GROUP BY target, poll_id
