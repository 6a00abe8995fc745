WITH consensus AS (
    SELECT contained_store_segment_headers IS TRUE AS contained_store_segment_headers, delta_since_parent_ms AS delta
    FROM stored_block_times
    WHERE chain = 'consensus'
)
SELECT contained_store_segment_headers, count(*) AS row_count,
    quantile_cont(delta, 0.5) AS p50_ms, quantile_cont(delta, 0.9) AS p90_ms, quantile_cont(delta, 0.99) AS p99_ms,
    avg(delta) AS mean_ms, stddev_samp(delta) AS stddev_ms, max(delta) AS max_ms
FROM consensus
GROUP BY ALL
