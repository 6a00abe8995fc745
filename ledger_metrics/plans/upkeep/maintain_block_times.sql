WITH compacted AS (SELECT * REPLACE (epoch_ms(timestamp_ms)::DATE AS folder_date) FROM {{newest_rows}}),
resumed AS (
    FROM compacted
    UNION ALL BY NAME
    FROM {{linear_steps}} AS step SEMI JOIN {{resume_block_times}} AS added USING (chain, block_number)
),
bounds AS (SELECT chain, min(block_number) AS low, max(block_number) AS high FROM resumed GROUP BY chain),
refetched AS (
    SELECT block.*
    FROM {{decoded_blocks}} AS block JOIN bounds USING (chain) ANTI JOIN resumed USING (chain, block_number)
    WHERE block.timestamp_ms IS NOT NULL AND block.block_number BETWEEN low AND high
),
repaired AS (
    FROM resumed
    UNION ALL BY NAME
    SELECT child.*, child.timestamp_ms - parent.timestamp_ms AS delta_since_parent_ms
    FROM refetched AS child
    JOIN (FROM resumed UNION ALL BY NAME FROM refetched) AS parent
        ON (parent.chain, parent.block_number + 1, parent.hash) = (child.chain, child.block_number, child.parent_hash)
),
reconciled AS (
    SELECT * REPLACE (coalesce(nullif(consensus_block_hash, ''), (
        SELECT max(consensus_block_hash) FROM link_updates WHERE link_updates.block_number = repaired.block_number
    )) AS consensus_block_hash)
    FROM repaired
),
staged AS (
    SELECT 'stored' AS stage, * FROM stored_block_times
    UNION ALL BY NAME SELECT 'compacted' AS stage, * FROM compacted
    UNION ALL BY NAME SELECT 'resumed' AS stage, * FROM resumed
    UNION ALL BY NAME SELECT 'repaired' AS stage, * FROM repaired
    UNION ALL BY NAME SELECT 'reconciled' AS stage, * FROM reconciled
),
parents AS (SELECT stage, chain, block_number + 1 AS block_number, list(hash) AS hashes FROM staged GROUP BY ALL)
SELECT stage, chain, count(*) AS row_count,
    max(block_number) - min(block_number) + 1 - count(DISTINCT block_number) AS missing_heights,
    count(*) - count(DISTINCT block_number) AS surplus_rows,
    count(*) FILTER (NOT list_contains(hashes, parent_hash)) AS broken_parents,
    count(*) FILTER (folder_date <> epoch_ms(timestamp_ms)::DATE) AS misfiled_rows,
    max(block_number) AS last_block,
    sum(delta_since_parent_ms)::BIGINT AS delta_sum_ms,
    coalesce(sum(bundle_count) FILTER (chain = 'consensus'), 0)::BIGINT AS bundle_sum,
    count(*) FILTER (chain = 'domain' AND coalesce(consensus_block_hash, '') = '') AS unresolved_links
FROM staged LEFT JOIN parents USING (stage, chain, block_number)
GROUP BY stage, chain
