SELECT epoch_ms(timestamp_ms)::DATE AS day, count(*) AS row_count, avg(coalesce(bundle_count, 0)) AS avg_bundles,
    count(*) FILTER (bundle_count > 0) / count(*) AS share_with_bundle,
    6::BIGINT AS expected_bundles, avg_bundles / 6 AS observed_over_expected
FROM stored_block_times
WHERE chain = 'consensus'
GROUP BY 1
