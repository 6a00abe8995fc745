WITH timed AS (
    SELECT *, quantile_disc(timestamp_ms, 0.5) OVER (PARTITION BY chain) AS start_time FROM {{decoded_blocks}}
),
starts AS (SELECT chain, min(block_number) AS start FROM timed WHERE timestamp_ms >= start_time GROUP BY chain)
SELECT chain, block_number, timestamp_ms, delta_since_parent_ms
FROM {{linear_steps}} AS step JOIN starts USING (chain)
WHERE chain IN ('consensus', 'domain') AND block_number BETWEEN start + 1 AND least(start + 99999, tip - 64)
