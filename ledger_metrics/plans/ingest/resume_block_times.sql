WITH stored AS (SELECT chain, max(block_number) AS highest FROM stored_block_times GROUP BY chain)
SELECT chain, block_number, hash, timestamp_ms, delta_since_parent_ms, date
FROM {{linear_steps}} AS step LEFT JOIN stored USING (chain)
WHERE chain IN ('consensus', 'domain')
    AND block_number BETWEEN coalesce(highest, greatest(1, tip - 5064)) + 1 AND tip - 64
