-- Each stored chain and height once, from its last run.
SELECT *, count(*) OVER (PARTITION BY chain, block_number) AS copies
FROM stored_block_times
QUALIFY row_number() OVER (PARTITION BY chain, block_number ORDER BY ingestion_ts_ms DESC) = 1
