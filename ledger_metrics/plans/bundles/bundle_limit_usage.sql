WITH limits AS (
    SELECT domain_id, nullif(6 * b_num // nullif(b_den, 0), 0) AS expected,
        max_block_size // expected AS max_bundle_size, max_block_weight // expected AS max_bundle_weight
    FROM domain_configs
)
SELECT domain_id, epoch_ms(slot * 1000)::DATE AS day, count(*) AS bundle_count, max_bundle_size, max_bundle_weight,
    avg(size_bytes) AS avg_size_bytes, avg(weight) AS avg_weight,
    if(max_bundle_size IS NULL, NULL, count(*) FILTER (size_bytes >= max_bundle_size)) AS at_size_limit,
    if(max_bundle_weight IS NULL, NULL, count(*) FILTER (weight >= max_bundle_weight)) AS at_weight_limit
FROM {{distinct_bundles}} AS bundle LEFT JOIN limits USING (domain_id)
GROUP BY domain_id, day, max_bundle_size, max_bundle_weight
