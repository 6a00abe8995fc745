SELECT block_number, event_index, operator_id, reason FROM {{judged_flags}} WHERE reason IS NOT NULL
