-- Committed runs (succeeded, one row per run_id) with the previous and next committed poll
-- of the same feed and target.
runs AS (
    SELECT run_id, any_value(session_id) AS session_id, any_value(poll_id) AS poll_id,
           any_value(feed) AS feed, any_value(target) AS target
    FROM poll_runs WHERE status = 'succeeded' GROUP BY run_id
),
lin AS (
    SELECT run_id, session_id, poll_id, feed, target,
           lag(poll_id) OVER w AS prev_poll_id,
           lead(poll_id) OVER w AS next_poll_id
    FROM runs
    WINDOW w AS (PARTITION BY feed, target ORDER BY poll_id)
)
