SELECT row_number() OVER (ORDER BY block_number DESC, domain_id, operator_id, ingestion_ts_ms, event) AS position, *
FROM stored_offline_events AS event
QUALIFY position <= 50
ORDER BY position
