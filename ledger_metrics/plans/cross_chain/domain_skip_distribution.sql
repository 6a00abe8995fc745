WITH sourced AS (SELECT * FROM {{domain_sources}} WHERE source IS NOT NULL)
SELECT block.source - parent.source - 1 AS skipped, count(*) AS domain_blocks,
    count(*) / sum(count(*)) OVER () AS share, avg(block.delta_since_parent_ms) AS avg_domain_ms
FROM sourced AS block JOIN sourced AS parent ON parent.block_number = block.block_number - 1
GROUP BY 1
