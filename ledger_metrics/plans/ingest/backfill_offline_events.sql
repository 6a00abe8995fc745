-- All columns but ingestion_ts_ms, which is the run's clock. Forty places show a double's exact value.
WITH flags AS (
    SELECT *, printf('%.40f', coalesce(shortfall / nullif(expected_bundles, 0) * 100, 0)) AS exact_percent
    FROM {{storable_flags}}
    WHERE block_number BETWEEN 1 AND tip - 64
)
SELECT block_number, block_hash, timestamp_ms,
    strftime(epoch_ms(timestamp_ms), '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp_utc,
    domain_id, epoch_index, operator_id, submitted_bundles, expected_bundles, min_required_bundles, shortfall,
    round(left(exact_percent, -37)::DECIMAL(30, 3), 2)::DOUBLE AS shortfall_pct, date
FROM flags
