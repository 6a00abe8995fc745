WITH heights AS (SELECT chain, block_number, list(DISTINCT hash) AS hashes FROM stored_block_times GROUP BY ALL)
SELECT stored.chain, count(*) AS row_count,
    count(*) FILTER (delta_since_parent_ms = 0) AS zero_deltas,
    count(*) FILTER (delta_since_parent_ms < 0) AS negative_deltas,
    avg(delta_since_parent_ms) / 6000 AS mean_over_expected,
    max(stored.block_number) - min(stored.block_number) + 1 - count(DISTINCT stored.block_number) AS missing_heights,
    count(*) - count(DISTINCT stored.block_number) AS surplus_rows,
    count(DISTINCT stored.block_number) FILTER (len(own.hashes) > 1) AS conflicting_heights,
    count(*) FILTER (NOT list_contains(below.hashes, parent_hash)) AS broken_parents,
    count(*) FILTER (folder_date <> epoch_ms(timestamp_ms)::DATE) AS misfiled_rows
FROM stored_block_times AS stored
JOIN heights AS own ON own.chain = stored.chain AND own.block_number = stored.block_number
LEFT JOIN heights AS below ON below.chain = stored.chain AND below.block_number = stored.block_number - 1
GROUP BY stored.chain
