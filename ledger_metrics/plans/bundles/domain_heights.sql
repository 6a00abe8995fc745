WITH placed AS (
    SELECT *, bundle_index = min(bundle_index) OVER (PARTITION BY domain_id, block_number) AS leads
    FROM {{distinct_bundles}}
)
SELECT block_number, bundle_index, domain_id, if(leads, 'NewHead', 'CurrentHead') AS receipt_type,
    (sum(if(leads, 1 + coalesce(missed_upgrades, 0), 0)) OVER (PARTITION BY domain_id ORDER BY block_number))::BIGINT
        AS domain_height
FROM placed
