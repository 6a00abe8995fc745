SELECT shortfall AS bundles_below_threshold, count(*) AS occurrences
FROM stored_offline_events
GROUP BY shortfall
ORDER BY shortfall
