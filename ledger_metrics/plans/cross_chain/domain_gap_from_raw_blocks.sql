WITH written AS (SELECT * FROM {{linear_steps}} WHERE block_number BETWEEN 2 AND tip - 64),
linked AS (SELECT * FROM written WHERE consensus_block_hash IS NOT NULL),
consensus AS (
    SELECT *, hash IN (SELECT consensus_block_hash FROM linked) AS connected FROM written WHERE chain = 'consensus'
),
bounds AS (SELECT min(block_number) AS min_bn, max(block_number) AS max_bn FROM consensus WHERE connected),
span AS (
    SELECT min_bn, max_bn, count(block_number) AS span_blocks, avg(delta_since_parent_ms) AS avg_consensus_ms,
        avg(delta_since_parent_ms) FILTER (NOT connected) AS avg_unconnected_ms,
        (SELECT count(DISTINCT consensus_block_hash) FROM linked) / nullif(count(block_number), 0) AS p
    FROM bounds LEFT JOIN consensus ON block_number BETWEEN min_bn AND max_bn
    GROUP BY min_bn, max_bn
)
SELECT *, avg_consensus_ms / p AS implied_domain_ms, (SELECT avg(delta_since_parent_ms) FROM linked) AS avg_domain_ms
FROM span
