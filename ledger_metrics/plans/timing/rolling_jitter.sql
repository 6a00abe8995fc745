WITH placed AS (
    SELECT chain, 'hour' AS grain, date_trunc('hour', epoch_ms(timestamp_ms)) AS period_start,
        INTERVAL 23 HOUR AS reach, delta_since_parent_ms AS delta
    FROM stored_block_times
    UNION ALL
    SELECT chain, 'day', date_trunc('day', epoch_ms(timestamp_ms)), INTERVAL 6 DAY, delta_since_parent_ms
    FROM stored_block_times
),
periods AS (
    SELECT chain, grain, period_start, count(*) AS row_count, avg(delta) AS mean_ms, stddev_samp(delta) AS jitter_ms
    FROM placed
    GROUP BY ALL
)
SELECT periods.*, count(*) AS rolling_count, avg(delta) AS rolling_mean_ms, stddev_samp(delta) AS rolling_jitter_ms
FROM periods
JOIN placed ON placed.chain = periods.chain AND placed.grain = periods.grain
    AND periods.period_start BETWEEN placed.period_start AND placed.period_start + reach
GROUP BY ALL
