WITH holes AS (
    SELECT chain, block_number + 1 AS first_missing,
        lead(block_number) OVER (PARTITION BY chain ORDER BY block_number) - 1 AS last_missing
    FROM stored_block_times
    QUALIFY last_missing >= first_missing
)
SELECT holes.*, last_missing - first_missing + 1 AS missing_blocks, count(DISTINCT block_number) AS refetched_blocks
FROM holes
LEFT JOIN raw_blocks ON raw_blocks.chain = holes.chain AND block_number BETWEEN first_missing AND last_missing
GROUP BY ALL
