WITH flags AS (
    SELECT domain_id, operator_id, epoch_index, max(shortfall) AS worst, min(timestamp_ms) AS first_ms,
        max(timestamp_ms) AS last_ms,
        epoch_index - row_number() OVER (PARTITION BY domain_id, operator_id ORDER BY epoch_index) AS run
    FROM stored_offline_events
    WHERE epoch_index <> 0
    GROUP BY domain_id, operator_id, epoch_index
)
SELECT domain_id, operator_id, min(epoch_index) AS first_epoch, max(epoch_index) AS last_epoch, count(*) AS epochs,
    sum(worst)::BIGINT AS total_shortfall, min(first_ms) AS started_ms, max(last_ms) AS ended_ms
FROM flags
GROUP BY domain_id, operator_id, run
