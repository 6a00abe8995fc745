WITH ends AS (SELECT domain_id, epoch_index, min(block_number) AS height FROM {{readable_completions}} GROUP BY 1, 2),
spans AS (
    SELECT own.domain_id, own.epoch_index, earlier.height AS low, own.height AS high
    FROM ends AS own JOIN ends AS earlier
        ON earlier.domain_id = own.domain_id AND earlier.epoch_index = own.epoch_index - 1
    WHERE earlier.height < own.height AND own.domain_id IN (SELECT domain_id FROM bundles)
)
SELECT spans.domain_id, spans.epoch_index, high - low AS span_blocks, count(block_number) AS bundle_count,
    count(DISTINCT block_number) / (high - low) AS observed_p, p_block AS predicted_p
FROM spans
LEFT JOIN {{predicted_domain_time}} AS model USING (domain_id, epoch_index)
LEFT JOIN {{distinct_bundles}} AS bundle
    ON bundle.domain_id = spans.domain_id AND block_number > low AND block_number <= high
GROUP BY spans.domain_id, spans.epoch_index, low, high, p_block
