SELECT position, timestamp_utc, block_number, operator_id, COLUMNS('_bundles$'), shortfall, shortfall_pct
FROM {{recent_offline_events}}
WHERE position <= 20
ORDER BY position
