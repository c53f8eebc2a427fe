-- with: _lineage, _asset_totals
SELECT c.target, c.poll_id, c.asset_name, c.download_count
FROM asset_totals c
WHERE c.prev_poll_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM asset_totals p
    WHERE p.target = c.target AND p.poll_id = c.prev_poll_id AND p.asset_name = c.asset_name)
