SELECT operator_id, slot, count(*) AS uses, min(block_number) AS first_block, max(block_number) AS last_block,
    count(DISTINCT block_number) < count(*) AS within_block
FROM {{distinct_bundles}}
GROUP BY 1, 2
HAVING uses > 1
