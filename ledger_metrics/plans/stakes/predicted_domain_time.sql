WITH epochs AS (
    SELECT domain_id, epoch_index,
        CASE WHEN count(win) = count(*) THEN 1 - product(1 - win) END AS q,
        CASE WHEN count(win) = count(*) THEN 1 - product(if(submitted > 0, 1 - win, 1)) END AS live_q
    FROM {{stake_chances}}
    GROUP BY 1, 2
)
SELECT domain_id, epoch_index,
    q / (1 / 6 + 5 / 6 * q) AS p_block, 6000 / nullif(p_block, 0) AS predicted_ms,
    live_q / (1 / 6 + 5 / 6 * live_q) AS live_p_block, 6000 / nullif(live_p_block, 0) AS live_predicted_ms
FROM epochs
