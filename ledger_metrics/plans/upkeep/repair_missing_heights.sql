WITH stored AS {{newest_rows}},
bounds AS (SELECT chain, min(block_number) AS low, max(block_number) AS high FROM stored GROUP BY chain),
refetched AS (
    SELECT block.*
    FROM {{decoded_blocks}} AS block JOIN bounds USING (chain) ANTI JOIN stored USING (chain, block_number)
    WHERE block.timestamp_ms IS NOT NULL AND block.block_number BETWEEN low AND high
),
parents AS (
    SELECT chain, block_number, hash, timestamp_ms, 'stored' AS parent_source FROM stored
    UNION ALL
    SELECT chain, block_number, hash, timestamp_ms, 'raw' FROM refetched
)
SELECT child.chain, child.block_number, child.hash, child.timestamp_ms,
    child.timestamp_ms - parent.timestamp_ms AS delta_since_parent_ms,
    epoch_ms(child.timestamp_ms)::DATE AS date, parent_source
FROM refetched AS child
JOIN parents AS parent
    ON parent.chain = child.chain AND parent.block_number = child.block_number - 1 AND parent.hash = child.parent_hash
