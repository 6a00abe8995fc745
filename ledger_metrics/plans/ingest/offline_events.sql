SELECT block_number, block_hash, timestamp_ms, event_index, operator_id, domain_id,
    submitted_bundles, expected_bundles, min_required_bundles, epoch_index, reason
FROM {{judged_flags}}
