-- with: _lineage
sizes AS (
    SELECT run_id, count(*) AS n FROM repo_stargazers GROUP BY run_id
    UNION ALL SELECT run_id, count(*) FROM repo_watchers GROUP BY run_id
    UNION ALL SELECT run_id, count(*) FROM repo_forks GROUP BY run_id
    UNION ALL SELECT run_id, count(*) FILTER (state = 'open') FROM repo_issues GROUP BY run_id
    UNION ALL SELECT run_id, count(*) FROM org_followers GROUP BY run_id),
listed AS (SELECT l.*, coalesce(n, 0) AS n FROM lin l LEFT JOIN sizes USING (run_id)),
latest AS (SELECT feed, target, n FROM listed WHERE next_poll_id IS NULL),
elements AS (
    SELECT l.target, l.prev_poll_id IS NULL AS is_first, l.next_poll_id IS NULL AS is_last, unnest(json_extract(assets, '$[*]')) AS e
    FROM repo_releases r JOIN lin l ON l.run_id = r.run_id AND l.feed = 'releases'
    WHERE json_valid(assets) AND (l.prev_poll_id IS NULL OR l.next_poll_id IS NULL)),
assets AS (
    SELECT target, is_first, is_last,
           CASE WHEN json_type(e, '$.browser_download_url') = 'VARCHAR'
                THEN regexp_extract(e->>'$.browser_download_url', '[^/]*$') END AS name,
           CASE WHEN json_type(e, '$.download_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN trunc(CAST(e->>'$.download_count' AS DOUBLE))::BIGINT
                WHEN regexp_full_match(trim(e->>'$.download_count'), '[+-]?[0-9]+')
                THEN coalesce(TRY_CAST(trim(e->>'$.download_count') AS BIGINT), 0) ELSE 0 END AS n
    FROM elements WHERE json_type(e) = 'OBJECT'),
named AS (
    SELECT target, sum(n) FILTER (is_last) - sum(n) FILTER (is_first) AS gained
    FROM assets WHERE name IS NOT NULL GROUP BY target, name),
gains AS (SELECT target, sum(gained) AS gained FROM named GROUP BY target),
downloads AS (SELECT target, sum(n) FILTER (is_last) AS n FROM assets GROUP BY target),
repositories AS (SELECT DISTINCT target FROM lin WHERE feed IN ('stargazers', 'watchers', 'forks', 'issues', 'releases'))
SELECT t.target, s.n AS stars, s.n - f.n AS stars_gained, w.n AS watchers, k.n AS forks, i.n AS open_issues,
       CASE WHEN r.target IS NOT NULL THEN coalesce(d.n, 0)::BIGINT END AS downloads,
       CASE WHEN r.target IS NOT NULL THEN coalesce(g.gained, 0)::BIGINT END AS downloads_gained, o.n AS followers
FROM repositories t
LEFT JOIN latest s ON s.target = t.target AND s.feed = 'stargazers'
LEFT JOIN listed f ON f.target = t.target AND f.feed = 'stargazers' AND f.prev_poll_id IS NULL
LEFT JOIN latest w ON w.target = t.target AND w.feed = 'watchers'
LEFT JOIN latest k ON k.target = t.target AND k.feed = 'forks'
LEFT JOIN latest i ON i.target = t.target AND i.feed = 'issues'
LEFT JOIN latest r ON r.target = t.target AND r.feed = 'releases'
LEFT JOIN latest o ON o.target = split_part(t.target, '/', 1) AND o.feed = 'followers'
LEFT JOIN downloads d ON d.target = t.target LEFT JOIN gains g ON g.target = t.target
