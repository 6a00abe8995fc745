SELECT epoch_ms(timestamp_ms)::DATE AS day, count(connected) AS consensus_blocks,
    avg(delta_since_parent_ms) FILTER (chain = 'consensus') AS avg_consensus_ms,
    avg(connected::INT) AS p,
    avg_consensus_ms / nullif(p, 0) AS implied_domain_ms,
    avg(delta_since_parent_ms) FILTER (chain = 'domain' AND consensus_block_hash IS NOT NULL) AS avg_domain_ms
FROM {{marked_rows}}
GROUP BY 1
HAVING consensus_blocks > 0
