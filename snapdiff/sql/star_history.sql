-- with: _lineage
firsts AS (
    SELECT l.target, s.login, CAST(min(s.starred_at) AT TIME ZONE 'UTC' AS DATE) AS day
    FROM repo_stargazers s JOIN lin l ON l.run_id = s.run_id
    WHERE l.feed = 'stargazers' AND l.next_poll_id IS NULL AND s.login IS NOT NULL AND s.starred_at IS NOT NULL
    GROUP BY l.target, s.login
)
SELECT target, day, count(*) AS new_stars, CAST(sum(count(*)) OVER (PARTITION BY target ORDER BY day) AS BIGINT) AS stars
FROM firsts GROUP BY target, day
