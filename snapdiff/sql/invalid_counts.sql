-- with: _lineage
elements AS (
    SELECT l.feed, l.target, l.poll_id, unnest(CAST(json_extract(r.assets, '$[*]') AS JSON[])) AS e
    FROM repo_releases r JOIN lin l ON l.run_id = r.run_id
    WHERE l.feed = 'releases' AND json_valid(r.assets) AND json_type(r.assets) = 'ARRAY'
),
analytics AS (
    SELECT DISTINCT l.feed, l.target, l.poll_id, f.formula_name, f.analytics
    FROM formula_analytics f JOIN lin l ON l.run_id = f.run_id
    WHERE l.feed = 'formulae' AND json_valid(f.analytics) AND json_type(f.analytics) = 'OBJECT'
),
counts AS (
    SELECT feed, target, poll_id,
           CASE WHEN json_type(e, '$.browser_download_url') = 'VARCHAR'
                THEN regexp_extract(e ->> '$.browser_download_url', '[^/]*$') END AS item, json_extract(e, '$.download_count') AS c
    FROM elements WHERE json_type(e) = 'OBJECT'
    UNION ALL
    SELECT feed, target, poll_id, w, json_extract(analytics, '$.install."' || w || '"."' || formula_name || '"')
    FROM analytics, (VALUES ('30d'), ('90d'), ('365d')) windows(w)
),
problems AS (
    SELECT *, CASE WHEN c IS NULL OR json_type(c) = 'NULL' THEN 'missing' WHEN json_type(c) IN ('UBIGINT', 'BIGINT') THEN NULL
                   WHEN json_type(c) = 'VARCHAR' THEN 'text' WHEN json_type(c) = 'DOUBLE' THEN 'number' ELSE 'other' END AS problem
    FROM counts
)
SELECT feed, target, poll_id, item, problem,
       CASE WHEN problem = 'text' THEN c ->> '$' WHEN problem <> 'missing' THEN CAST(c AS VARCHAR) END AS value
FROM problems WHERE problem IS NOT NULL
