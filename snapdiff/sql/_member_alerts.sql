-- One alert per non-baseline membership poll with new rows.
member_roll AS (
    SELECT n.feed, n.target, n.poll_id, count(*) AS n_new,
           coalesce(string_agg(n.label, ', ' ORDER BY n.label), '') AS names
    FROM new_rows n GROUP BY n.feed, n.target, n.poll_id
),
member_alerts AS (
    SELECT m.feed, m.target, m.poll_id, '' AS item, m.n_new, s.total,
           (CASE WHEN m.n_new = 1 THEN '' ELSE 's' END) AS s, m.names
    FROM member_roll m JOIN sizes s USING (feed, target, poll_id)
),
member_alert_rows AS (
    SELECT sha256(concat_ws(chr(31), feed, target, CAST(poll_id AS VARCHAR), item)) AS alert_id,
           feed, target, poll_id, item, CAST(n_new AS BIGINT) AS n_new, CAST(total AS BIGINT) AS total,
           CASE feed
             WHEN 'stargazers' THEN '⭐ ' || n_new || ' new repo stargazer' || s || ' for ' || target
                  || ' (' || names || ')' || chr(10) || 'total stargazers : ' || total
             WHEN 'watchers' THEN '👀 ' || n_new || ' new repo watcher' || s || ' for ' || target
                  || ' (' || names || ')' || chr(10) || 'total repo watchers : ' || total
             WHEN 'forks' THEN '🍴 ' || n_new || ' new repo fork' || s || ' for ' || target
                  || ' (' || names || ')' || chr(10) || 'total repo forks : ' || total
             WHEN 'issues' THEN '📊 ' || n_new || ' new repo issue' || s || ' for ' || target
                  || ' (raised by ' || names || ')' || chr(10) || 'total repo issues : ' || total
             WHEN 'followers' THEN '🙋 ' || n_new || ' new org follower' || s || ' for ' || target
                  || ' (' || names || ')' || chr(10) || 'total org followers : ' || total
           END AS message
    FROM member_alerts
)
