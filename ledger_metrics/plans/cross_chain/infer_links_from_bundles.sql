WITH blocks AS {{domain_sources}},
anchored AS (
    SELECT block.block_number, anchor.block_number AS anchor_block, anchor.source
    FROM (SELECT * FROM blocks WHERE consensus_block_hash IS NULL) AS block
    ASOF LEFT JOIN (SELECT * FROM blocks WHERE source IS NOT NULL) AS anchor ON block.block_number > anchor.block_number
),
makers AS (
    SELECT block_number AS height, 1 + arg_min(coalesce(missed_upgrades, 0), bundle_index) AS made
    FROM bundles
    WHERE domain_id = 0
    GROUP BY 1
),
counted AS (
    SELECT anchored.*, height, sum(made) OVER (PARTITION BY block_number ORDER BY height) AS made_since
    FROM anchored LEFT JOIN makers ON height > source
)
SELECT block_number, anchor_block, min(height) FILTER (made_since >= block_number - anchor_block) AS consensus_block
FROM counted
GROUP BY 1, 2
