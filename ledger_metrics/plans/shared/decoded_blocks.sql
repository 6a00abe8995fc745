-- Each raw block once, with its time, its enrichment and the tip of its chain.
SELECT DISTINCT
    chain, block_number, hash, parent_hash,
    coalesce(CASE WHEN regexp_full_match(called, '[0-9]{1,15}') THEN called::BIGINT END, state_timestamp_ms)
        AS timestamp_ms,
    CASE WHEN chain = 'consensus' THEN coalesce(segments, 0) > 0 END AS contained_store_segment_headers,
    CASE WHEN chain = 'consensus' THEN coalesce(stored_bundles, 0) END AS bundle_count,
    CASE WHEN chain = 'domain' THEN nullif(lower(link), '') END AS consensus_block_hash,
    max(block_number) OVER (PARTITION BY chain) AS tip
FROM (
    SELECT *,
        [x.args[1] FOR x IN extrinsics IF x.section = 'timestamp' AND x.method = 'set'][1] AS called,
        len([e FOR e IN events IF e.section = 'archive' AND e.method = 'SegmentHeaderStored']) AS segments,
        len([e FOR e IN events IF e.section = 'domains' AND e.method = 'BundleStored']) AS stored_bundles,
        [d.data FOR d IN digest_logs IF d.kind = 'PreRuntime' AND d.engine_id = '0x52475452'][1] AS link
    FROM raw_blocks
)
