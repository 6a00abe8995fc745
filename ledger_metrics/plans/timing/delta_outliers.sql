SELECT chain, block_number, hash, timestamp_ms, delta_since_parent_ms, delta_since_parent_ms / 6000 AS times_expected
FROM stored_block_times
WHERE delta_since_parent_ms > 18000
