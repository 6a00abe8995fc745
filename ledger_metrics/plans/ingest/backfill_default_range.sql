SELECT chain, block_number, timestamp_ms, delta_since_parent_ms,
    greatest(1, tip - 5064) AS range_start, tip - 64 AS range_end
FROM {{linear_steps}}
WHERE chain IN ('consensus', 'domain') AND block_number BETWEEN range_start + 1 AND range_end
