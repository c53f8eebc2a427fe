-- with: _lineage
started AS (SELECT DISTINCT run_id, started_at FROM poll_runs),
listed AS (
    SELECT l.target, s.login, l.poll_id, l.prev_poll_id, t.started_at, s.starred_at,
           row_number() OVER (PARTITION BY l.target, s.login
                              ORDER BY l.poll_id, l.prev_poll_id NULLS FIRST, t.started_at NULLS FIRST,
                                       s.starred_at NULLS FIRST) AS rn
    FROM repo_stargazers s
    JOIN lin l ON l.run_id = s.run_id AND l.feed = 'stargazers'
    JOIN started t ON t.run_id = s.run_id
    WHERE s.login IS NOT NULL
)
SELECT target, login, poll_id AS first_poll_id, timezone('UTC', starred_at) AS starred_at,
       timezone('UTC', started_at) AS listed_at,
       (epoch_us(started_at) - epoch_us(starred_at)) / 1e6 AS lag_seconds
FROM listed
WHERE rn = 1 AND prev_poll_id IS NOT NULL AND starred_at IS NOT NULL
