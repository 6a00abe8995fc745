WITH network AS (
    SELECT date_trunc('hour', epoch_ms(timestamp_ms)) AS hour,
        unnest(['mean_delta', 'jitter']) AS metric,
        unnest([avg(delta_since_parent_ms), stddev_samp(delta_since_parent_ms)]) AS measure
    FROM stored_block_times
    WHERE chain = 'consensus'
    GROUP BY 1
),
flags AS (
    SELECT date_trunc('hour', epoch_ms(timestamp_ms)) AS hour, count(*) AS n FROM stored_offline_events GROUP BY 1
),
pairs AS (
    SELECT metric, measure, coalesce(n, 0) AS n FROM network LEFT JOIN flags USING (hour) WHERE measure IS NOT NULL
)
SELECT metric, count(n) AS hours, coalesce(sum(n), 0)::BIGINT AS offline_events,
    CASE WHEN min(n) < max(n) AND min(measure) < max(measure) THEN corr(n, measure) END AS correlation
FROM (VALUES ('mean_delta'), ('jitter')) AS metrics(metric) LEFT JOIN pairs USING (metric)
GROUP BY metric
