-- All columns but ingestion_ts_ms, which is the run's clock.
SELECT chain, block_number, hash, parent_hash, timestamp_ms, timestamp_utc, delta_since_parent_ms,
    contained_store_segment_headers, bundle_count, date
FROM {{linear_steps}}
WHERE chain = 'consensus' AND block_number BETWEEN 2 AND tip - 64
