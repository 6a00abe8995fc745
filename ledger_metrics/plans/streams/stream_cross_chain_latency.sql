SELECT head.arrival_id AS domain_arrival_id, made_from.arrival_id AS consensus_arrival_id,
    head.block_number AS domain_block, made_from.block_number AS consensus_block,
    head.timestamp_ms - made_from.timestamp_ms AS latency_ms,
    epoch_us(head.received_at) - epoch_us(made_from.received_at) AS arrival_lag_us
FROM {{announced_heads}} AS head
JOIN head_feed AS made_from ON made_from.chain = 'consensus' AND made_from.hash = head.consensus_block_hash
WHERE abs(arrival_lag_us) <= 600000000
