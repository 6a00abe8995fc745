-- Whether each hour closes, and its rows that come after that. The hours' other metrics include those rows.
WITH placed AS (SELECT *, date_trunc('hour', epoch_ms(timestamp_ms)) AS window_start FROM stored_block_times),
closings AS (
    SELECT chain, window_start, (
        SELECT min(ingestion_ts_ms) FROM stored_block_times AS closer
        WHERE closer.chain = hours.chain AND epoch_ms(closer.timestamp_ms) >= window_start + INTERVAL 70 MINUTES
    ) AS closed_at
    FROM (SELECT DISTINCT chain, window_start FROM placed) AS hours
)
SELECT chain, window_start, closed_at IS NOT NULL AS closed,
    count(*) FILTER (ingestion_ts_ms > closed_at) AS late_rows,
    avg(delta_since_parent_ms) FILTER (closed_at IS NULL OR ingestion_ts_ms <= closed_at) AS on_time_mean_ms
FROM placed JOIN closings USING (chain, window_start)
GROUP BY chain, window_start, closed_at
