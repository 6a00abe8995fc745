WITH newest AS {{newest_rows}},
pairs AS (
    SELECT block.timestamp_ms - made_from.timestamp_ms AS latency
    FROM newest AS block JOIN newest AS made_from ON made_from.hash = block.consensus_block_hash
    WHERE block.chain = 'domain' AND made_from.chain = 'consensus'
)
SELECT count(*) AS row_count,
    quantile_cont(latency, 0.5) AS p50_ms, quantile_cont(latency, 0.9) AS p90_ms,
    quantile_cont(latency, 0.99) AS p99_ms,
    avg(latency) AS mean_ms, stddev_samp(latency) AS stddev_ms, max(latency) AS max_ms
FROM pairs
