-- Asset elements of committed release records and their totals per target, poll and name.
rel_el AS (
    SELECT l.target, l.poll_id, l.prev_poll_id, l.next_poll_id, r.release_id, e.value AS e
    FROM repo_releases r
    JOIN lin l ON l.run_id = r.run_id AND l.feed = 'releases',
    json_each(CASE WHEN json_valid(r.assets) THEN (CASE WHEN json_type(r.assets) = 'ARRAY' THEN r.assets END) END) e
),
asset_el AS (
    SELECT target, poll_id, prev_poll_id, next_poll_id, release_id,
           regexp_extract(
               CASE WHEN json_type(e, '$.browser_download_url') = 'VARCHAR'
                    THEN json_extract_string(e, '$.browser_download_url') END,
               '[^/]*$') AS asset_name,
           CASE WHEN json_type(e, '$.download_count') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(e, '$.download_count') AS BIGINT) END AS download_count
    FROM rel_el
),
asset_totals AS (
    SELECT target, poll_id, any_value(prev_poll_id) AS prev_poll_id,
           any_value(next_poll_id) AS next_poll_id, asset_name,
           CAST(sum(download_count) AS BIGINT) AS download_count
    FROM asset_el WHERE asset_name IS NOT NULL
    GROUP BY target, poll_id, asset_name
),
asset_deltas AS (
    SELECT c.target, c.poll_id, c.asset_name, p.download_count AS prev_count,
           c.download_count AS cur_count, c.download_count - p.download_count AS delta
    FROM asset_totals c
    JOIN asset_totals p
      ON p.target = c.target AND p.poll_id = c.prev_poll_id AND p.asset_name = c.asset_name
),
asset_gate AS (
    SELECT *, CAST(sum(delta) OVER (PARTITION BY target, poll_id) AS BIGINT) AS net_delta
    FROM asset_deltas
),
release_alert_rows AS (
    SELECT sha256(concat_ws(chr(31), 'releases', target, CAST(poll_id AS VARCHAR), asset_name)) AS alert_id,
           'releases' AS feed, target, poll_id, asset_name AS item, CAST(delta AS BIGINT) AS n_new,
           CAST(NULL AS BIGINT) AS total,
           '📦 ' || delta || ' new GitHub release download' || (CASE WHEN delta = 1 THEN '' ELSE 's' END)
               || ' for ' || asset_name AS message
    FROM asset_gate WHERE coalesce(net_delta > 0, false) AND delta > 0
)
