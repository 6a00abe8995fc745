WITH transitions AS (
    SELECT block_number,
        count(*) FILTER (method = 'DomainEpochCompleted') AS epoch_transitions,
        count(*) FILTER (method = 'OperatorOffline') AS offline_events
    FROM {{domain_events}}
    GROUP BY block_number
    HAVING epoch_transitions > 0
)
SELECT *,
    (sum(epoch_transitions) OVER (ORDER BY block_number))::BIGINT AS total_epochs,
    (sum(offline_events) OVER (ORDER BY block_number))::BIGINT AS total_offline
FROM transitions
