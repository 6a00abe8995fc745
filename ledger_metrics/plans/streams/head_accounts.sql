-- What the block-time stream makes of each chain's heads, whatever its batches.
WITH outcomes AS (
    SELECT chain, arrival_id, timestamp_ms, arrival_id IN (SELECT arrival_id FROM {{stream_block_times}}) AS written,
        epoch_ms(date_trunc('millisecond', received_at)) - timestamp_ms AS lag_ms
    FROM head_feed
)
SELECT chain, count(arrival_id) AS heads, heads - count(timestamp_ms) AS untimed_heads,
    count(*) FILTER (written) AS written_rows, count(timestamp_ms) - written_rows AS skipped_heads,
    max(arrival_id) AS last_arrival_id, avg(lag_ms) AS mean_lag_ms, max(lag_ms) AS max_lag_ms
FROM unnest(['consensus', 'domain']) AS chains(chain) LEFT JOIN outcomes USING (chain)
GROUP BY chain
