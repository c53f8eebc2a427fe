-- with: _inventory
SELECT expected_id, n_conforming, n_conforming = 1 AS passed FROM audit
