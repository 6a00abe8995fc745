SELECT * REPLACE (coalesce(epoch_index, 0) AS epoch_index)
FROM {{judged_flags}}
WHERE reason IS NULL OR reason = 'other_domain'
