-- Member key and label of every record of the five membership feeds, the snapshots of
-- committed runs, and the new rows of each non-baseline poll.
member_rec AS (
    SELECT 'stargazers' AS feed, run_id, login AS member_key, login AS label FROM repo_stargazers
    UNION ALL
    SELECT 'watchers', run_id, login, login FROM repo_watchers
    UNION ALL
    SELECT 'forks', run_id, fo, fo FROM (
        SELECT run_id,
               CASE WHEN json_valid(fork_owner) THEN
                   (CASE WHEN json_type(fork_owner, '$.login') = 'VARCHAR'
                         THEN json_extract_string(fork_owner, '$.login') END) END AS fo
        FROM repo_forks)
    UNION ALL
    SELECT 'issues', run_id, CAST(id AS VARCHAR),
           CASE WHEN json_valid("user") THEN
               (CASE WHEN json_type("user", '$.login') = 'VARCHAR'
                     THEN json_extract_string("user", '$.login') END) END
    FROM repo_issues
    UNION ALL
    SELECT 'followers', run_id, login, login FROM org_followers
),
snap AS (
    SELECT l.feed, l.target, l.poll_id, l.prev_poll_id, l.next_poll_id, r.member_key, r.label
    FROM member_rec r JOIN lin l ON l.run_id = r.run_id AND l.feed = r.feed
),
cur AS (
    SELECT feed, target, poll_id, member_key, label FROM snap WHERE prev_poll_id IS NOT NULL
),
prev AS (
    SELECT feed, target, next_poll_id AS poll_id, poll_id AS prev_poll_id, member_key, label
    FROM snap WHERE next_poll_id IS NOT NULL
),
new_rows AS (
    SELECT c.* FROM cur c
    WHERE c.member_key IS NULL OR NOT EXISTS (
        SELECT 1 FROM prev p
        WHERE p.feed = c.feed AND p.target = c.target AND p.poll_id = c.poll_id
          AND p.member_key = c.member_key)
),
sizes AS (
    SELECT l.feed, l.target, l.poll_id, count(r.run_id) AS total
    FROM lin l LEFT JOIN member_rec r ON r.run_id = l.run_id AND r.feed = l.feed
    WHERE l.feed IN ('stargazers', 'watchers', 'forks', 'issues', 'followers')
    GROUP BY l.feed, l.target, l.poll_id
)
