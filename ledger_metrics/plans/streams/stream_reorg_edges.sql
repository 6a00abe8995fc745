SELECT arrival_id, chain, block_number, hash,
    lag(hash) OVER arrivals AS previous_hash, block_number - lag(block_number) OVER arrivals AS step,
    CASE
        WHEN hash = previous_hash THEN 'repeat'
        WHEN step <= 0 THEN 'rollback'
        WHEN step = 1 THEN 'other_parent'
        ELSE 'jump'
    END AS kind
FROM head_feed
WINDOW arrivals AS (PARTITION BY chain ORDER BY arrival_id)
QUALIFY parent_hash <> previous_hash
