-- Install counts of each committed formula poll and their changes since the previous poll.
formula_runs AS (
    SELECT l.target, l.poll_id, l.prev_poll_id, any_value(f.formula_name) AS formula_name,
           any_value(f.analytics) AS analytics
    FROM formula_analytics f JOIN lin l ON l.run_id = f.run_id AND l.feed = 'formulae'
    GROUP BY l.target, l.poll_id, l.prev_poll_id
),
installs AS (
    SELECT target, poll_id, prev_poll_id,
           CASE WHEN json_valid(analytics) THEN (CASE WHEN json_type(analytics, '$.install."30d"."' || formula_name || '"') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(analytics, '$.install."30d"."' || formula_name || '"') AS BIGINT) END) END AS installs_30d,
           CASE WHEN json_valid(analytics) THEN (CASE WHEN json_type(analytics, '$.install."90d"."' || formula_name || '"') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(analytics, '$.install."90d"."' || formula_name || '"') AS BIGINT) END) END AS installs_90d,
           CASE WHEN json_valid(analytics) THEN (CASE WHEN json_type(analytics, '$.install."365d"."' || formula_name || '"') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(analytics, '$.install."365d"."' || formula_name || '"') AS BIGINT) END) END AS installs_365d
    FROM formula_runs
),
install_deltas AS (
    SELECT c.target, c.poll_id,
           c.installs_30d - p.installs_30d AS d_30d,
           c.installs_90d - p.installs_90d AS d_90d,
           c.installs_365d - p.installs_365d AS d_365d
    FROM installs c JOIN installs p ON p.target = c.target AND p.poll_id = c.prev_poll_id
),
install_new AS (
    SELECT *, CASE WHEN d_30d IS NOT NULL AND d_90d IS NOT NULL AND d_365d IS NOT NULL
                   THEN greatest(d_30d, d_90d, d_365d) END AS new_installs
    FROM install_deltas
),
formula_alert_rows AS (
    SELECT sha256(concat_ws(chr(31), 'formulae', target, CAST(poll_id AS VARCHAR), '')) AS alert_id,
           'formulae' AS feed, target, poll_id, '' AS item, CAST(new_installs AS BIGINT) AS n_new,
           CAST(NULL AS BIGINT) AS total,
           '🍺 ' || new_installs || ' new homebrew download' || (CASE WHEN new_installs = 1 THEN '' ELSE 's' END)
               || ' for ' || target AS message
    FROM install_new WHERE new_installs > 0
)
