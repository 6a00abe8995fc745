WITH counted AS (
    SELECT floor((delta_since_parent_ms + 500) / 1000)::BIGINT AS slots, count(*) AS row_count
    FROM stored_block_times
    WHERE chain = 'consensus'
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER () AS share,
    sum(row_count) OVER (ORDER BY slots) / sum(row_count) OVER () AS cumulative_share,
    CASE WHEN slots >= 1 THEN pow(5 / 6, slots - 1) / 6 ELSE 0 END AS expected_share,
    CASE WHEN slots >= 1 THEN 1 - pow(5 / 6, slots) ELSE 0 END AS expected_cumulative
FROM counted
