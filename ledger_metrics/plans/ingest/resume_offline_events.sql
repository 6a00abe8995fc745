WITH dataset AS (
    SELECT block_number, timestamp_ms, shortfall, false AS added FROM stored_offline_events
    UNION ALL
    SELECT block_number, timestamp_ms, shortfall, true
    FROM {{storable_flags}}
    WHERE block_number BETWEEN (SELECT coalesce(max(block_number), 0) + 1 FROM stored_offline_events) AND tip - 64
)
SELECT epoch_ms(timestamp_ms)::DATE AS date,
    count(*) FILTER (NOT added) AS kept_rows, count(*) FILTER (added) AS added_rows,
    max(block_number) AS last_block, sum(shortfall)::BIGINT AS total_shortfall
FROM dataset
GROUP BY 1
