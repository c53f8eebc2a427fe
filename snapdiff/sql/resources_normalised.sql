-- with: _inventory
SELECT listing_id, kind, subscription_id, resource_group, parent, name, location, account_kind, sku, properties
FROM res
