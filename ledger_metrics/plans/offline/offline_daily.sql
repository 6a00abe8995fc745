SELECT epoch_ms(timestamp_ms)::DATE AS day, count(*) AS offline_events,
    count(DISTINCT operator_id) AS unique_operators, count(DISTINCT block_number) AS epoch_transitions
FROM stored_offline_events
GROUP BY day
ORDER BY day
