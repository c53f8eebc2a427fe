runs_once AS (
    SELECT run_id, any_value(feed) AS feed, any_value(target) AS target,
           any_value(poll_id) AS poll_id, any_value(status) AS status
    FROM poll_runs GROUP BY run_id
),
agg AS (
    SELECT feed, target,
           count(*) FILTER (WHERE status = 'succeeded') AS n_succeeded,
           count(*) FILTER (WHERE status = 'failed') AS n_failed,
           count(*) FILTER (WHERE status = 'running') AS n_running,
           min(poll_id) FILTER (WHERE status = 'succeeded') AS first_poll_id,
           max(poll_id) FILTER (WHERE status = 'succeeded') AS last_poll_id
    FROM runs_once GROUP BY feed, target
)
SELECT feed, target, CAST(n_succeeded AS BIGINT) AS n_succeeded, CAST(n_failed AS BIGINT) AS n_failed,
       CAST(n_running AS BIGINT) AS n_running, first_poll_id, last_poll_id,
       CAST(coalesce((
           SELECT count(*) FROM range(a.first_poll_id + 1, a.last_poll_id) r(p)
           WHERE NOT EXISTS (SELECT 1 FROM runs_once x WHERE x.feed = a.feed AND x.target = a.target
                             AND x.poll_id = r.p AND x.status = 'succeeded')), 0) AS BIGINT) AS n_missed
FROM agg a
