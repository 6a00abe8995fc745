WITH span AS (
    SELECT avg(delta_since_parent_ms) AS avg_consensus_ms,
        (SELECT count(*) FROM {{stored_links}}) / nullif(count(*), 0) AS p
    FROM {{spanned_rows}}
)
SELECT *, avg_consensus_ms / p AS implied_domain_ms,
    (
        SELECT avg(delta_since_parent_ms) FROM stored_block_times
        WHERE chain = 'domain' AND consensus_block_hash IS NOT NULL
    ) AS avg_domain_ms
FROM span
