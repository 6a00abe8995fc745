WITH consensus AS (FROM {{newest_rows}} WHERE chain = 'consensus'),
stored AS (
    SELECT block_number, delta_since_parent_ms AS delta, nullif(consensus_block_hash, '') AS link
    FROM {{newest_rows}}
    WHERE chain = 'domain'
),
updated AS (
    SELECT block_number, delta, consensus_block_hash AS link FROM stored JOIN {{reconcile_links}} USING (block_number)
),
anchors AS (
    SELECT updated.block_number AS anchor, min(consensus.block_number) AS source
    FROM updated JOIN consensus ON hash = link
    GROUP BY 1
),
makers AS (
    SELECT block_number AS height, 1 + arg_min(coalesce(missed_upgrades, 0), bundle_index) AS made
    FROM bundles
    WHERE domain_id = 0
    GROUP BY 1
),
counted AS (
    SELECT block_number, anchor, height, sum(made) OVER (PARTITION BY block_number ORDER BY height) AS made_since
    FROM (FROM updated WHERE link IS NULL) ASOF JOIN anchors ON block_number > anchor JOIN makers ON height > source
),
sources AS (
    SELECT block_number, min(height) AS source FROM counted WHERE made_since >= block_number - anchor GROUP BY 1
),
inferred AS (
    SELECT updated.block_number, delta, coalesce(link, nullif(lower(hash), '')) AS link
    FROM updated LEFT JOIN sources USING (block_number) LEFT JOIN consensus ON consensus.block_number = source
),
staged AS (
    SELECT 'stored' AS stage, * FROM stored
    UNION ALL SELECT 'updated', * FROM updated
    UNION ALL SELECT 'inferred', * FROM inferred
),
domain AS (
    SELECT stage, count(block_number) - count(link) AS unresolved_blocks, count(DISTINCT link) AS links,
        avg(delta) FILTER (link IS NOT NULL) AS avg_domain_ms
    FROM (VALUES ('stored'), ('updated'), ('inferred')) AS stages(stage) LEFT JOIN staged USING (stage)
    GROUP BY stage
),
connected AS (SELECT DISTINCT stage, consensus.block_number, true AS is_link FROM staged JOIN consensus ON hash = link),
spans AS (
    SELECT stage, count(*) AS blocks, avg(delta_since_parent_ms) AS avg_consensus_ms,
        avg(delta_since_parent_ms) FILTER (is_link IS NULL) AS avg_unconnected_ms
    FROM (SELECT stage, min(block_number) AS low, max(block_number) AS high FROM connected GROUP BY stage)
    JOIN consensus ON block_number BETWEEN low AND high
    LEFT JOIN connected USING (stage, block_number)
    GROUP BY stage
)
SELECT stage, unresolved_blocks, coalesce(blocks, 0) AS span_blocks, avg_consensus_ms, avg_unconnected_ms,
    links / blocks AS p, avg_consensus_ms / p AS implied_domain_ms, avg_domain_ms
FROM domain LEFT JOIN spans USING (stage)
