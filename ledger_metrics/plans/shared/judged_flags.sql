-- Each offline event with its block, its epoch, and the reason, if any, that makes it irregular.
WITH done AS {{readable_completions}},
flags AS (
    SELECT block_number, event_index, hash AS block_hash, timestamp_ms, tip,
        numbers[1] AS operator_id, numbers[2] AS domain_id, numbers[3] AS submitted_bundles,
        numbers[4] AS expected_bundles, numbers[5] AS min_required_bundles, list_count(numbers) = 5 AS readable
    FROM {{domain_events}} AS event
    JOIN {{decoded_blocks}} AS block USING (block_number)
    WHERE chain = 'consensus' AND method = 'OperatorOffline'
),
own AS (SELECT block_number, domain_id, arg_min(epoch_index, event_index) AS epoch_index FROM done GROUP BY ALL)
SELECT flags.*,
    own.epoch_index,
    min_required_bundles - submitted_bundles AS shortfall,
    epoch_ms(timestamp_ms)::DATE AS date,
    CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN block_number NOT IN (SELECT block_number FROM done) THEN 'no_epoch'
        WHEN timestamp_ms IS NULL THEN 'no_time'
        WHEN own.epoch_index IS NULL THEN 'other_domain'
    END AS reason
FROM flags LEFT JOIN own USING (block_number, domain_id)
