-- with: _lineage, _member_snapshots
polls AS (
    SELECT feed, target, poll_id, row_number() OVER (PARTITION BY feed, target ORDER BY poll_id) AS place,
           count(*) OVER (PARTITION BY feed, target) AS n_polls FROM lin),
held AS (SELECT DISTINCT feed, target, member_key, poll_id FROM snap WHERE member_key IS NOT NULL),
placed AS (
    SELECT feed, target, member_key, poll_id, place, n_polls,
           place - row_number() OVER (PARTITION BY feed, target, member_key ORDER BY place) AS stay
    FROM held JOIN polls USING (feed, target, poll_id))
SELECT feed, target, member_key, min(poll_id) AS from_poll_id,
       CASE WHEN max(place) < max(n_polls) THEN max(poll_id) END AS to_poll_id
FROM placed GROUP BY feed, target, member_key, stay
