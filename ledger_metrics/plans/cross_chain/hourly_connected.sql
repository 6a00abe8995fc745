SELECT CASE WHEN hash IN {{stored_links}} THEN 'connected' ELSE 'not_connected' END AS grp,
    date_trunc('hour', epoch_ms(timestamp_ms)) AS hour,
    avg(delta_since_parent_ms) AS avg_ms, quantile_cont(delta_since_parent_ms, 0.5) AS p50_ms
FROM stored_block_times
WHERE chain = 'consensus'
GROUP BY 1, 2
ORDER BY 2, 1
