WITH blocks AS {{decoded_blocks}}
SELECT child.* EXCLUDE (tip),
    CASE
        WHEN child.timestamp_ms IS NULL THEN 'no_time'
        WHEN parent.timestamp_ms IS NULL THEN 'gap'
        WHEN parent.hash <> child.parent_hash THEN 'parent_mismatch'
    END AS skip_reason,
    CASE WHEN parent.hash = child.parent_hash THEN child.timestamp_ms - parent.timestamp_ms END AS delta_since_parent_ms
FROM blocks AS child
LEFT JOIN blocks AS parent ON parent.chain = child.chain AND parent.block_number = child.block_number - 1
