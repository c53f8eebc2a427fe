-- Listed resources normalised to a common identity, matched to expected resources.
listed AS (
    SELECT listing_id,
           CASE relation
               WHEN 'resources.resource_groups' THEN 'resource_group'
               WHEN 'storage.accounts' THEN 'storage_account'
               WHEN 'log_analytics.workspaces' THEN 'log_analytics_workspace'
               WHEN 'storage.file_shares' THEN 'file_share'
               WHEN 'container_instances.container_groups' THEN 'container_instance'
               WHEN 'container_registry.registries' THEN 'container_registry'
           END AS kind,
           subscription_id, resource_group, account_name, name AS listed_name, location,
           kind AS account_kind, sku, properties,
           CASE WHEN json_valid(properties) THEN (CASE WHEN json_type(properties, '$.primaryEndpoints.blob') = 'VARCHAR'
                THEN json_extract_string(properties, '$.primaryEndpoints.blob') END) END AS blob
    FROM cloud_resources
),
res AS (
    SELECT listing_id, kind, subscription_id, resource_group,
           CASE WHEN kind = 'file_share' THEN account_name ELSE '' END AS parent,
           CASE WHEN kind = 'storage_account'
                THEN (CASE WHEN strpos(blob, '//') > 0 THEN regexp_extract(blob, '//([^.]*)', 1) END)
                ELSE listed_name END AS name,
           location, account_kind, sku, properties
    FROM listed
),
exp AS (
    SELECT expected_id, kind, subscription_id, resource_group,
           CASE WHEN kind = 'file_share' THEN account_name ELSE '' END AS parent,
           name, location AS expected_location, storage_kind
    FROM expected_resources
),
matched AS (
    SELECT e.expected_id, e.kind, r.listing_id,
        coalesce(CASE e.kind
            WHEN 'resource_group' THEN r.location = e.expected_location
                AND json_valid(r.properties) AND json_type(r.properties, '$.provisioningState') = 'VARCHAR'
                AND json_extract_string(r.properties, '$.provisioningState') = 'Succeeded'
            WHEN 'storage_account' THEN r.account_kind = e.storage_kind
                AND json_valid(r.sku) AND json_type(r.sku, '$.name') = 'VARCHAR' AND json_extract_string(r.sku, '$.name') = 'Standard_LRS'
                AND json_type(r.sku, '$.tier') = 'VARCHAR' AND json_extract_string(r.sku, '$.tier') = 'Standard'
            WHEN 'log_analytics_workspace' THEN r.location = e.expected_location
            WHEN 'file_share' THEN json_valid(r.properties)
                AND json_type(r.properties, '$.accessTier') = 'VARCHAR'
                AND json_extract_string(r.properties, '$.accessTier') = 'TransactionOptimized'
                AND json_type(r.properties, '$.shareQuota') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                AND CAST(json_extract(r.properties, '$.shareQuota') AS DOUBLE) = 5120
            WHEN 'container_instance' THEN json_valid(r.properties)
                AND json_type(r.properties, '$.provisioningState') = 'VARCHAR'
                AND json_extract_string(r.properties, '$.provisioningState') = 'Succeeded'
            WHEN 'container_registry' THEN json_valid(r.properties)
                AND json_type(r.properties, '$.adminUserEnabled') = 'BOOLEAN'
                AND json_extract_string(r.properties, '$.adminUserEnabled') = 'true'
                AND json_valid(r.sku) AND json_type(r.sku, '$.name') = 'VARCHAR' AND json_extract_string(r.sku, '$.name') = 'Standard'
                AND json_type(r.sku, '$.tier') = 'VARCHAR' AND json_extract_string(r.sku, '$.tier') = 'Standard'
        END, false) AS conforms
    FROM exp e LEFT JOIN res r
      ON r.kind = e.kind AND r.subscription_id = e.subscription_id
     AND r.resource_group = e.resource_group AND r.parent = e.parent AND r.name = e.name
),
audit AS (
    SELECT expected_id, kind, CAST(count(listing_id) AS BIGINT) AS n_found,
           CAST(count(*) FILTER (WHERE listing_id IS NOT NULL AND conforms) AS BIGINT) AS n_conforming
    FROM matched GROUP BY expected_id, kind
)
