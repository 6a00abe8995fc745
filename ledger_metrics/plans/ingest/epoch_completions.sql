SELECT *,
    CASE WHEN lag(epoch_index) OVER history = epoch_index - 1 THEN block_number - lag(block_number) OVER history END
        AS epoch_blocks
FROM {{readable_completions}}
WINDOW history AS (PARTITION BY domain_id ORDER BY block_number, event_index)
