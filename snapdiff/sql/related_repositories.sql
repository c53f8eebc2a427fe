-- with: _lineage, _member_snapshots
stars AS (
    SELECT DISTINCT target, member_key FROM snap
    WHERE feed = 'stargazers' AND next_poll_id IS NULL AND member_key IS NOT NULL),
stargazers AS (SELECT target, count(*) AS n FROM stars GROUP BY target),
pairs AS (
    SELECT a.target, b.target AS other_target, count(*) AS shared
    FROM stars a JOIN stars b ON a.member_key = b.member_key AND a.target <> b.target GROUP BY ALL),
scored AS (
    SELECT p.target, p.other_target, p.shared, p.shared / (x.n + y.n - p.shared) AS similarity
    FROM pairs p JOIN stargazers x ON x.target = p.target JOIN stargazers y ON y.target = p.other_target),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY similarity DESC, other_target) AS rank FROM scored)
SELECT target, rank, other_target, shared, similarity FROM ranked WHERE rank <= 10
