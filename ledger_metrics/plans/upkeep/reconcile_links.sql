WITH latest AS (
    SELECT * FROM link_updates WHERE consensus_block_hash <> ''
    QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY resolved_at DESC, update_id DESC) = 1
)
SELECT stored.block_number,
    coalesce(nullif(stored.consensus_block_hash, ''), lower(latest.consensus_block_hash)) AS consensus_block_hash,
    CASE
        WHEN stored.consensus_block_hash <> '' THEN 'kept'
        WHEN update_id IS NOT NULL THEN 'filled'
        ELSE 'unresolved'
    END AS status,
    update_id
FROM {{newest_rows}} AS stored
LEFT JOIN latest ON latest.block_number = stored.block_number AND coalesce(stored.consensus_block_hash, '') = ''
WHERE chain = 'domain'
