SELECT block_number, event_index, numbers[1] AS domain_id, numbers[2] AS epoch_index
FROM {{domain_events}}
WHERE method = 'DomainEpochCompleted' AND numbers[1] IS NOT NULL AND numbers[2] IS NOT NULL
