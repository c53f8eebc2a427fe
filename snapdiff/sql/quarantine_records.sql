status AS (SELECT run_id, any_value(status) AS status FROM poll_runs GROUP BY run_id),
rec AS (
    SELECT 'stargazers' AS feed, run_id, CASE WHEN login IS NULL THEN 'missing_key' END AS own FROM repo_stargazers
    UNION ALL SELECT 'watchers', run_id, CASE WHEN login IS NULL THEN 'missing_key' END FROM repo_watchers
    UNION ALL SELECT 'forks', run_id,
        CASE WHEN (CASE WHEN json_valid(fork_owner) THEN (CASE WHEN json_type(fork_owner, '$.login') = 'VARCHAR'
                   THEN json_extract_string(fork_owner, '$.login') END) END) IS NULL THEN 'missing_key' END
    FROM repo_forks
    UNION ALL SELECT 'issues', run_id, NULL FROM repo_issues
    UNION ALL SELECT 'followers', run_id, CASE WHEN login IS NULL THEN 'missing_key' END FROM org_followers
    UNION ALL SELECT 'releases', run_id,
        CASE WHEN json_valid(assets) THEN (CASE WHEN json_type(assets) = 'ARRAY' THEN NULL ELSE 'bad_json' END) ELSE 'bad_json' END
    FROM repo_releases
    UNION ALL SELECT 'formulae', run_id,
        CASE WHEN json_valid(analytics) THEN (CASE WHEN json_type(analytics) = 'OBJECT' THEN NULL ELSE 'bad_json' END) ELSE 'bad_json' END
    FROM formula_analytics
),
reasons AS (
    SELECT r.feed, r.run_id,
           CASE WHEN s.status IS NULL THEN 'unknown_run'
                WHEN s.status <> 'succeeded' THEN 'uncommitted_run'
                ELSE r.own END AS reason
    FROM rec r LEFT JOIN status s ON s.run_id = r.run_id
)
SELECT feed, run_id, reason FROM reasons WHERE reason IS NOT NULL
