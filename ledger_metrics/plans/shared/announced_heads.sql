-- Each announcement with its enrichment.
SELECT *,
    CASE WHEN chain = 'consensus' THEN
        coalesce(len([e FOR e IN events IF e.section = 'archive' AND e.method = 'SegmentHeaderStored']), 0) > 0
    END AS contained_store_segment_headers,
    CASE WHEN chain = 'consensus' THEN
        coalesce(len([e FOR e IN events IF e.section = 'domains' AND e.method = 'BundleStored']), 0)
    END AS bundle_count,
    CASE WHEN chain = 'domain' THEN
        nullif(lower([d.data FOR d IN digest_logs IF d.kind = 'PreRuntime' AND d.engine_id = '0x52475452'][1]), '')
    END AS consensus_block_hash
FROM head_feed
