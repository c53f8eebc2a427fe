-- with: _inventory
SELECT expected_id, n_found, n_found = 1 AS passed FROM audit
