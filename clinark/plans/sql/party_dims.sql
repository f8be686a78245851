SELECT 'organization_dim' AS lookup, 0 AS key, 'Unknown' AS description
UNION ALL SELECT 'provider_dim', 0, 'Unknown'
UNION ALL SELECT 'payer_dim', 0, 'Unknown'
