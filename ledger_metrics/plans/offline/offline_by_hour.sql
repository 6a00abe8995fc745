SELECT hour(epoch_ms(timestamp_ms)) AS hour_of_day, count(*) AS offline_events,
    count(DISTINCT operator_id) AS unique_operators
FROM stored_offline_events
GROUP BY hour_of_day
ORDER BY hour_of_day
