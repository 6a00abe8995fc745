SELECT chain, date_trunc('hour', epoch_ms(timestamp_ms)) AS window_start, count(*) AS row_count,
    quantile_cont(delta_since_parent_ms, 0.5) AS p50_ms,
    quantile_cont(delta_since_parent_ms, 0.9) AS p90_ms,
    quantile_cont(delta_since_parent_ms, 0.99) AS p99_ms,
    max(delta_since_parent_ms) AS max_ms
FROM stored_block_times
GROUP BY ALL
