SELECT lookup, CAST(key AS INTEGER) AS key, description FROM (
    SELECT 'organization_dim' AS lookup, 0 AS key, 'Unknown' AS description
    UNION ALL SELECT 'provider_dim', 0, 'Unknown'
    UNION ALL SELECT 'payer_dim', 0, 'Unknown'
    UNION ALL
    SELECT lookup, row_number() OVER (PARTITION BY lookup ORDER BY v), v
    FROM (SELECT DISTINCT 'organization_dim' AS lookup, organization AS v FROM encounters WHERE organization IS NOT NULL AND organization <> 'Unknown'
          UNION SELECT DISTINCT 'provider_dim', provider FROM encounters WHERE provider IS NOT NULL AND provider <> 'Unknown'
          UNION SELECT DISTINCT 'payer_dim', payer FROM encounters WHERE payer IS NOT NULL AND payer <> 'Unknown')
)
