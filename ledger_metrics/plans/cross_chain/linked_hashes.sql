SELECT block.consensus_block_hash, count(DISTINCT block.block_number) AS domain_blocks,
    min(block.block_number) AS first_domain_block, min(made_from.block_number) AS consensus_block
FROM stored_block_times AS block
LEFT JOIN stored_block_times AS made_from
    ON made_from.chain = 'consensus' AND made_from.hash = block.consensus_block_hash
WHERE block.chain = 'domain' AND block.consensus_block_hash IS NOT NULL
GROUP BY 1
