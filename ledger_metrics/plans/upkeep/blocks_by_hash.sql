SELECT DISTINCT chain, block_number, hash, timestamp_ms
FROM stored_block_times
WHERE hash IN (SELECT lower(consensus_block_hash) FROM link_updates)
