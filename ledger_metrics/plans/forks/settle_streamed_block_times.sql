WITH streamed AS (SELECT * FROM {{stream_block_times}} WHERE chain IN ('consensus', 'domain')),
extents AS (SELECT chain, min(block_number) AS low, max(block_number) AS high FROM streamed GROUP BY chain),
due AS (
    SELECT chain, block_number, raw.hash, count(arrival_id) AS streamed_rows
    FROM {{decoded_blocks}} AS raw JOIN extents USING (chain) LEFT JOIN streamed USING (chain, block_number)
    WHERE block_number BETWEEN low AND least(high, tip - 64)
    GROUP BY ALL
),
offered AS (FROM streamed UNION ALL BY NAME FROM {{linear_steps}} WHERE block_number >= 2)
SELECT chain, block_number, hash, timestamp_ms, delta_since_parent_ms,
    contained_store_segment_headers, bundle_count, consensus_block_hash, date,
    CASE WHEN arrival_id IS NOT NULL THEN 'confirmed' WHEN streamed_rows > 0 THEN 'replaced' ELSE 'added' END AS status,
    streamed_rows - (arrival_id IS NOT NULL)::INTEGER AS dropped_rows
FROM due JOIN offered USING (chain, block_number, hash)
QUALIFY row_number() OVER (PARTITION BY chain, block_number ORDER BY arrival_id DESC NULLS LAST) = 1
