SELECT DISTINCT consensus_block_hash FROM stored_block_times WHERE chain = 'domain' AND consensus_block_hash IS NOT NULL
