WITH aged AS (
    SELECT chain, delta_since_parent_ms AS delta, max(timestamp_ms) OVER () - timestamp_ms AS age_ms,
        unnest([1, 24, 168])::BIGINT AS window_hours
    FROM stored_block_times
)
SELECT chain, window_hours, count(*) AS row_count,
    quantile_cont(delta, 0.5) AS p50_ms, quantile_cont(delta, 0.9) AS p90_ms, quantile_cont(delta, 0.99) AS p99_ms,
    avg(delta) AS mean_ms, stddev_samp(delta) AS stddev_ms, max(delta) AS max_ms,
    count(*) FILTER (delta > 18000) AS outliers
FROM aged
WHERE age_ms < window_hours * 3600000
GROUP BY ALL
