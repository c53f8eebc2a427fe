-- with: _lineage
issues AS (
    SELECT l.target, i.id, any_value(i.state) AS state, any_value(lower(i.title || ' ' || coalesce(i.body, ''))) AS text
    FROM repo_issues i JOIN lin l ON l.run_id = i.run_id AND l.feed = 'issues' AND l.next_poll_id IS NULL GROUP BY ALL),
words AS (SELECT target, id, unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+')) AS word FROM issues),
used AS (SELECT target, id, word, count(*) AS f FROM words GROUP BY ALL),
known AS (SELECT target, word, count(*) AS d FROM used GROUP BY ALL),
sizes AS (SELECT target, count(*) AS n FROM issues GROUP BY target),
weights AS (
    SELECT target, id, word, (1 + ln(f)) * ln(n / d) AS w FROM used JOIN known USING (target, word) JOIN sizes USING (target)),
norms AS (SELECT target, id, sqrt(sum(w * w)) AS norm FROM weights GROUP BY ALL),
products AS (
    SELECT a.target, a.id, b.id AS similar_id, sum(a.w * b.w) AS product
    FROM weights a JOIN weights b ON a.target = b.target AND a.word = b.word AND b.id < a.id GROUP BY ALL),
scored AS (
    SELECT p.target, p.id, p.similar_id, round(product / (x.norm * y.norm), 6) AS similarity
    FROM products p JOIN issues i ON i.target = p.target AND i.id = p.id AND i.state = 'open'
    JOIN norms x ON x.target = p.target AND x.id = p.id JOIN norms y ON y.target = p.target AND y.id = p.similar_id
    WHERE x.norm > 0 AND y.norm > 0),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY target, id ORDER BY similarity DESC, similar_id) AS rank FROM scored WHERE similarity > 0)
SELECT target, id, rank, similar_id, similarity FROM ranked WHERE rank <= 3
