SELECT chain, folder_date, count(*) AS row_count,
    count(*) FILTER (chain = 'consensus' AND contained_store_segment_headers) AS segment_rows,
    count(*) FILTER (chain <> 'consensus') AS flagless_rows,
    (sum(coalesce(bundle_count, 0)) FILTER (chain = 'consensus'))::BIGINT AS bundle_sum,
    count(*) FILTER (chain = 'domain' AND consensus_block_hash <> '') AS linked_rows,
    strftime(epoch_ms(min(timestamp_ms)), '%Y-%m-%dT%H:%M:%S.%gZ') AS first_utc,
    strftime(epoch_ms(max(timestamp_ms)), '%Y-%m-%dT%H:%M:%S.%gZ') AS last_utc
FROM stored_block_times
GROUP BY chain, folder_date
