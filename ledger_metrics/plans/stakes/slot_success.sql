SELECT domain_id, epoch_index, count(*) AS operators, max(share) AS top_share,
    CASE WHEN count(win) = count(*) THEN 1 - product(1 - win) END AS p_slot,
    1 - exp(-max(b_num / nullif(b_den, 0))) AS p_slot_equal
FROM {{stake_chances}}
GROUP BY 1, 2
