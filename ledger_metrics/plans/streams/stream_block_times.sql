SELECT arrival_id, chain, block_number, hash, timestamp_ms,
    timestamp_ms - lag(timestamp_ms) OVER arrivals AS delta_since_parent_ms,
    contained_store_segment_headers, bundle_count, consensus_block_hash, epoch_ms(timestamp_ms)::DATE AS date
FROM {{announced_heads}}
WHERE timestamp_ms IS NOT NULL
WINDOW arrivals AS (PARTITION BY chain ORDER BY arrival_id)
QUALIFY parent_hash = lag(hash) OVER arrivals
