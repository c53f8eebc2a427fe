-- with: _lineage
stars AS (
    SELECT l.target, s.login, min(s.starred_at) AS at
    FROM repo_stargazers s JOIN lin l ON l.run_id = s.run_id AND l.feed = 'stargazers'
    WHERE s.login IS NOT NULL AND s.starred_at IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT a.login, b.login AS partner FROM stars a JOIN stars b ON a.target = b.target AND a.login <> b.login
        AND b.at BETWEEN a.at - INTERVAL 24 HOUR AND a.at + INTERVAL 24 HOUR
    GROUP BY ALL HAVING count(*) >= 2),
reached AS (
    SELECT reach.login, min(reach.other) AS group_login FROM (
        WITH RECURSIVE reach AS (
            SELECT login, partner AS other FROM pairs
            UNION SELECT r.login, p.partner FROM reach r JOIN pairs p ON p.login = r.other)
        SELECT * FROM reach) reach GROUP BY reach.login),
sizes AS (SELECT group_login, count(*) AS group_size FROM reached GROUP BY group_login),
partners AS (SELECT login, count(*) AS n_partners FROM pairs GROUP BY login)
SELECT login, group_login, group_size, n_partners FROM reached JOIN sizes USING (group_login) JOIN partners USING (login)
