SELECT * EXCLUDE (epoch_transitions) FROM {{offline_daily}}
ORDER BY day
