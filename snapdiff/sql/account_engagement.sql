-- with: _lineage, _member_snapshots
ties AS (
    SELECT CASE feed WHEN 'issues' THEN label ELSE member_key END AS login, feed, target, member_key
    FROM snap WHERE next_poll_id IS NULL)
SELECT login,
       count(DISTINCT target) FILTER (feed = 'stargazers') AS n_starred,
       count(DISTINCT target) FILTER (feed = 'watchers') AS n_watched,
       count(DISTINCT target) FILTER (feed = 'forks') AS n_forked,
       count(DISTINCT member_key) FILTER (feed = 'issues') AS n_reported,
       count(DISTINCT target) FILTER (feed = 'followers') AS n_followed
FROM ties WHERE login IS NOT NULL GROUP BY login
