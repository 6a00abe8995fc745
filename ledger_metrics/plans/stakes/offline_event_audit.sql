WITH audited AS (
    SELECT * FROM {{detect_offline}} AS seat SEMI JOIN stored_offline_events USING (domain_id, epoch_index)
)
SELECT domain_id, epoch_index, operator_id,
    max(CASE
        WHEN flagged IS NULL THEN 'unknown_operator'
        WHEN block_number IS NULL THEN if(flagged, 'missing_event', NULL)
        WHEN NOT flagged THEN 'unexpected_event'
        WHEN submitted_bundles <> submitted OR event.expected_bundles <> audited.expected_bundles
            OR event.min_required_bundles <> audited.min_required_bundles THEN 'different_counts'
    END) AS finding,
    count(block_number) AS stored_rows
FROM audited FULL JOIN stored_offline_events AS event USING (domain_id, epoch_index, operator_id)
GROUP BY 1, 2, 3
HAVING finding IS NOT NULL
