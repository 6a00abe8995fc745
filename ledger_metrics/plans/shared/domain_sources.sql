-- Each domain height with the lowest consensus height that has its link.
WITH newest AS {{newest_rows}}
SELECT block.block_number, block.consensus_block_hash, block.delta_since_parent_ms,
    min(made_from.block_number) AS source
FROM newest AS block
LEFT JOIN newest AS made_from ON made_from.chain = 'consensus' AND made_from.hash = block.consensus_block_hash
WHERE block.chain = 'domain'
GROUP BY ALL
