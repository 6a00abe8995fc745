-- Each bundle with the highest block whose slot lies before its own, and its block's future slot.
WITH reached AS (
    SELECT slot, max(max(block_number)) OVER (ORDER BY slot) AS produced_after FROM block_slots GROUP BY slot
)
SELECT bundle.*, produced_after,
    bundle.block_number - coalesce(produced_after, 0) AS age,
    coalesce(bundle.slot > future_slot, false) AS in_future
FROM {{distinct_bundles}} AS bundle
ASOF LEFT JOIN reached ON bundle.slot > reached.slot
LEFT JOIN block_slots ON block_slots.block_number = bundle.block_number
