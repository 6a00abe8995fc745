SELECT operator_id, count(*) AS times_flagged, count(*) FILTER (submitted_bundles = 0) AS silent_epochs,
    sum(shortfall)::BIGINT AS total_shortfall, max(shortfall) AS worst_shortfall,
    min(timestamp_ms) AS first_flagged_ms, max(timestamp_ms) AS last_flagged_ms
FROM (SELECT DISTINCT * EXCLUDE (ingestion_ts_ms, folder_date) FROM stored_offline_events)
GROUP BY operator_id
