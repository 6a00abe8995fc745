WITH claims AS (
    SELECT DISTINCT chain, block_number, lower(trim(hash, ' ')) AS explorer_hash,
        floor(epoch_us(block_time) * 0.001)::BIGINT AS explorer_ms
    FROM explorer_blocks
),
stored AS (
    SELECT chain, block_number, lower(trim(hash, ' ')) AS stored_hash, timestamp_ms AS stored_ms FROM {{newest_rows}}
)
SELECT chain, block_number,
    CASE
        WHEN stored_ms IS NULL THEN 'not_stored'
        WHEN explorer_ms = stored_ms THEN 'hash'
        WHEN explorer_hash = stored_hash THEN 'time'
        ELSE 'hash_and_time'
    END AS problem,
    explorer_hash, stored_hash, explorer_ms, stored_ms
FROM claims LEFT JOIN stored USING (chain, block_number)
WHERE (explorer_hash = stored_hash AND explorer_ms = stored_ms) IS NOT TRUE
