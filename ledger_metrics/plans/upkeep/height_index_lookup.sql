WITH chains AS (
    SELECT chain, max(block_number) + 1 AS resume_from,
        coalesce(max(block_number) FILTER (folder_date <> epoch_ms(timestamp_ms)::DATE), max(block_number)) AS middle,
        greatest(0, middle - 2500) AS range_start, middle + 2500 AS range_end
    FROM stored_block_times
    GROUP BY chain
)
SELECT chain, folder_date, count(*) AS row_count, min(block_number) AS first_block, max(block_number) AS last_block,
    resume_from, range_start, range_end, first_block <= range_end AND last_block >= range_start AS needed,
    count(*) FILTER (block_number BETWEEN range_start AND range_end) AS range_rows,
    avg(delta_since_parent_ms) FILTER (block_number BETWEEN range_start AND range_end) AS range_mean_ms
FROM stored_block_times JOIN chains USING (chain)
GROUP BY chain, folder_date, resume_from, range_start, range_end
