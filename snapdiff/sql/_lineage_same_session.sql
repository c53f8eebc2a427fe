-- Committed runs whose neighbours count only within the same monitor session.
runs AS (
    SELECT run_id, any_value(session_id) AS session_id, any_value(poll_id) AS poll_id,
           any_value(feed) AS feed, any_value(target) AS target
    FROM poll_runs WHERE status = 'succeeded' GROUP BY run_id
),
lin AS (
    SELECT run_id, session_id, poll_id, feed, target,
           CASE WHEN lag(session_id) OVER w = session_id THEN lag(poll_id) OVER w END AS prev_poll_id,
           CASE WHEN lead(session_id) OVER w = session_id THEN lead(poll_id) OVER w END AS next_poll_id
    FROM runs
    WINDOW w AS (PARTITION BY feed, target ORDER BY poll_id)
)
