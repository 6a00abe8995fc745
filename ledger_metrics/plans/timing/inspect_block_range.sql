WITH placed AS (
    SELECT delta_since_parent_ms AS delta, block_number,
        min(block_number) OVER () AS low, max(block_number) OVER () AS high, (high - low) // 4 AS quarter
    FROM stored_block_times
    WHERE chain = 'consensus'
)
SELECT bounds, count(delta) AS row_count,
    quantile_cont(delta, 0.5) AS p50_ms, quantile_cont(delta, 0.9) AS p90_ms, quantile_cont(delta, 0.99) AS p99_ms,
    avg(delta) AS mean_ms, stddev_samp(delta) AS stddev_ms, max(delta) AS max_ms
FROM (VALUES ('none'), ('start'), ('end'), ('both')) AS choices(bounds)
LEFT JOIN placed
    ON (bounds IN ('none', 'end') OR block_number >= low + quarter)
    AND (bounds IN ('none', 'start') OR block_number <= high - quarter)
GROUP BY bounds
