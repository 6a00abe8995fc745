WITH scanned AS (
    SELECT domain_id, min(nullif(epoch_index, 0)) AS low, max(epoch_index) AS high FROM stored_offline_events GROUP BY 1
),
flags AS (SELECT DISTINCT domain_id, epoch_index, operator_id, true AS is_stored FROM stored_offline_events)
SELECT operator_id, count(*) AS checked_epochs, count(is_stored) AS flagged_epochs,
    flagged_epochs / checked_epochs AS flag_rate, 100 * flagged_epochs > checked_epochs AS above_tau
FROM {{detect_offline}} AS seat JOIN scanned USING (domain_id)
LEFT JOIN flags USING (domain_id, epoch_index, operator_id)
WHERE checked AND epoch_index BETWEEN low AND high
GROUP BY operator_id
