SELECT count(*) AS transition_blocks,
    coalesce(max(total_epochs), 0) AS epoch_transitions, coalesce(max(total_offline), 0) AS offline_events
FROM {{epoch_transition_log}}
