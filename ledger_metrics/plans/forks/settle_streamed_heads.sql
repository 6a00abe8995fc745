WITH streamed AS (
    SELECT chain, block_number, arg_max(hash, arrival_id) AS streamed_hash, count(DISTINCT hash) - 1 AS rivals
    FROM head_feed
    GROUP BY ALL
),
confirmed AS (SELECT chain, block_number, hash AS final_hash FROM {{decoded_blocks}} WHERE block_number <= tip - 64)
SELECT chain, block_number, coalesce(final_hash, streamed_hash) AS hash, streamed_hash, rivals,
    CASE WHEN final_hash IS NULL THEN 'provisional' WHEN final_hash = streamed_hash THEN 'confirmed' ELSE 'replaced' END
        AS status
FROM streamed LEFT JOIN confirmed USING (chain, block_number)
