-- with: _lineage, _asset_totals
SELECT target, poll_id, release_id, asset_name, download_count FROM asset_el
