WITH tips AS (SELECT chain, max(block_number) AS tip FROM raw_blocks GROUP BY chain),
judged AS (FROM {{block_deltas}} AS block JOIN tips USING (chain) WHERE block_number BETWEEN 2 AND tip - 64),
found(job, measure) AS (
    SELECT chain, coalesce(skip_reason, 'rows') FROM judged
    UNION ALL
    SELECT chain, 'unresolved_link' FROM judged
    WHERE chain = 'domain' AND skip_reason IS NULL AND consensus_block_hash IS NULL
    UNION ALL
    SELECT 'offline', 'epoch_completions' FROM {{readable_completions}}
    WHERE block_number BETWEEN 1 AND (SELECT tip - 64 FROM tips WHERE chain = 'consensus')
    UNION ALL
    SELECT 'offline', CASE
        WHEN reason = 'unreadable' THEN 'unreadable_events'
        WHEN reason IS NULL OR reason = 'other_domain' THEN 'offline_events'
    END
    FROM {{judged_flags}}
    WHERE block_number BETWEEN 1 AND tip - 64
),
listed(job, measure) AS (
    FROM unnest(['consensus', 'domain']) AS jobs,
        unnest(['rows', 'no_time', 'gap', 'parent_mismatch', 'unresolved_link']) AS measures
    UNION ALL
    SELECT 'offline', unnest(['epoch_completions', 'offline_events', 'unreadable_events'])
)
SELECT job, measure, count(found.job) AS total FROM listed LEFT JOIN found USING (job, measure) GROUP BY ALL
