-- with: _lineage, _asset_totals
SELECT target, poll_id, asset_name, prev_count, cur_count, delta, net_delta,
       coalesce(net_delta > 0, false) AS gate_open
FROM asset_gate
