-- with: _inventory
SELECT r.listing_id, r.kind, r.subscription_id, r.resource_group, r.name FROM res r
WHERE NOT EXISTS (
    SELECT 1 FROM exp e
    WHERE r.kind = e.kind AND r.subscription_id = e.subscription_id
      AND r.resource_group = e.resource_group AND r.parent = e.parent AND r.name = e.name)
