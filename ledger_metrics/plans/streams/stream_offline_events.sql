SELECT block_number, event_index, timestamp_ms, domain_id, epoch_index, operator_id,
    submitted_bundles, expected_bundles, min_required_bundles, shortfall, date
FROM {{storable_flags}}
