SELECT count(*) AS total_events, count(DISTINCT operator_id) AS unique_operators,
    count(DISTINCT domain_id) AS unique_domains, min(timestamp_utc) AS first_event, max(timestamp_utc) AS last_event,
    avg(shortfall_pct) AS avg_shortfall_pct
FROM stored_offline_events
