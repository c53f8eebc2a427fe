-- with: _lineage
listed AS (
    SELECT DISTINCT l.target, l.poll_id, l.prev_poll_id IS NULL AS is_first, r.release_id, r.tag_name, r.published_at, r.assets
    FROM repo_releases r JOIN lin l ON l.run_id = r.run_id WHERE l.feed = 'releases'
),
elements AS (
    SELECT target, release_id, poll_id, unnest(CAST(json_extract(assets, '$[*]') AS JSON[])) AS e
    FROM listed WHERE json_valid(assets) AND json_type(assets) = 'ARRAY'
),
readings AS (
    SELECT target, release_id, e ->> '$.browser_download_url' AS url, poll_id, max(CAST(e ->> '$.download_count' AS BIGINT)) AS n
    FROM elements WHERE json_type(e, '$.browser_download_url') = 'VARCHAR' AND json_type(e, '$.download_count') IN ('UBIGINT', 'BIGINT')
    GROUP BY ALL
),
known AS (
    SELECT target, release_id, arg_max({'t': tag_name, 'p': published_at}, poll_id) AS last, bool_or(is_first) AS in_first
    FROM listed GROUP BY target, release_id
),
steps AS (
    SELECT r.*, k.in_first, lag(n) OVER w AS before, lead(n) OVER w IS NULL AS is_last
    FROM readings r JOIN known k USING (target, release_id)
    WINDOW w AS (PARTITION BY r.target, r.release_id, url ORDER BY poll_id)
),
sums AS (
    SELECT target, release_id, sum(CASE WHEN is_last THEN n END) AS downloads,
           sum(greatest(n - coalesce(before, CASE WHEN in_first THEN n ELSE 0 END), 0)) AS gained
    FROM steps GROUP BY target, release_id
)
SELECT k.target, k.release_id, k.last.t AS tag_name, k.last.p AS published_at, CAST(coalesce(downloads, 0) AS BIGINT) AS downloads,
       CAST(coalesce(gained, 0) AS BIGINT) AS new_downloads,
       CASE WHEN sum(gained) OVER (PARTITION BY k.target) > 0
            THEN coalesce(gained, 0) / sum(gained) OVER (PARTITION BY k.target) END AS share
FROM known k LEFT JOIN sums s ON s.target = k.target AND s.release_id = k.release_id
