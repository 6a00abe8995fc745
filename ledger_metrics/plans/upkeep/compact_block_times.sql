SELECT chain, block_number, hash, timestamp_ms, delta_since_parent_ms, consensus_block_hash, ingestion_ts_ms,
    epoch_ms(timestamp_ms)::DATE AS date, date <> folder_date AS refiled, copies
FROM {{newest_rows}}
