SELECT block_number, bundle_index, operator_id, slot,
    max(slot) OVER (PARTITION BY operator_id ORDER BY block_number RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS highest_earlier_slot,
    coalesce(slot <= highest_earlier_slot, false) AS not_above_earlier,
    row_number() OVER (PARTITION BY operator_id, block_number, slot ORDER BY bundle_index) > 1 AS repeated_in_block
FROM {{distinct_bundles}}
