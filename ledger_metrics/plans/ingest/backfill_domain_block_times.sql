-- All columns but ingestion_ts_ms, which is the run's clock.
SELECT chain, block_number, hash, parent_hash, timestamp_ms, timestamp_utc, delta_since_parent_ms,
    consensus_block_hash, date
FROM {{linear_steps}}
WHERE chain = 'domain' AND block_number BETWEEN 2 AND tip - 64
