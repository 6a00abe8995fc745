SELECT domain_id, epoch_index, operator_id, total::DECIMAL(38, 0) AS total_stake, share AS stake_share,
    win AS win_probability, b_num BETWEEN 1 AND b_den AS b_valid
FROM {{stake_chances}}
