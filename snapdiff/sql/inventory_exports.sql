-- with: _inventory
ws AS (
    SELECT subscription_id, resource_group, name,
           min(CASE WHEN json_valid(properties) THEN (CASE WHEN json_type(properties, '$.customerId') = 'VARCHAR'
               THEN json_extract_string(properties, '$.customerId') END) END) AS customer_id
    FROM res WHERE kind = 'log_analytics_workspace'
    GROUP BY subscription_id, resource_group, name
)
SELECT e.expected_id, e.kind,
       CASE WHEN e.kind = 'storage_account' THEN NULL ELSE w.customer_id END AS customer_id,
       CASE WHEN e.kind = 'storage_account'
            THEN (CASE WHEN json_valid(k.keys) THEN (CASE WHEN json_type(k.keys, '$[0].value') = 'VARCHAR'
                  THEN json_extract_string(k.keys, '$[0].value') END) END)
            ELSE k.primary_shared_key END AS secret
FROM expected_resources e
JOIN (SELECT * FROM cloud_keys QUALIFY row_number() OVER (
      PARTITION BY relation, subscription_id, resource_group, name ORDER BY key_id) = 1) k
  ON k.subscription_id = e.subscription_id AND k.resource_group = e.resource_group AND k.name = e.name
 AND k.relation = CASE e.kind WHEN 'storage_account' THEN 'storage.accounts_keys'
                              WHEN 'log_analytics_workspace' THEN 'log_analytics.shared_keys' END
LEFT JOIN ws w
  ON e.kind = 'log_analytics_workspace' AND w.subscription_id = e.subscription_id
 AND w.resource_group = e.resource_group AND w.name = e.name
