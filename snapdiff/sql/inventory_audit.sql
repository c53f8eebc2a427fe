-- with: _inventory
SELECT expected_id, kind, n_found, n_conforming,
       CASE WHEN n_found = 0 THEN 'missing' WHEN n_conforming > 0 THEN 'conforming' ELSE 'drifted' END AS status
FROM audit
