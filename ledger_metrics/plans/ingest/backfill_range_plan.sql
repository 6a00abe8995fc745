WITH jobs AS (
    SELECT job, chain,
        (SELECT max(block_number) FROM raw_blocks WHERE chain = listed.chain) AS tip,
        1 + CASE job
            WHEN 'offline' THEN (SELECT max(block_number) FROM stored_offline_events)
            ELSE (SELECT max(block_number) FROM stored_block_times WHERE chain = listed.chain)
        END AS resume_from
    FROM (VALUES ('consensus', 'consensus'), ('domain', 'domain'), ('offline', 'consensus')) AS listed(job, chain)
),
plans AS (
    SELECT *, tip - 64 AS confirmed_tip,
        CASE WHEN job = 'offline' THEN 1 WHEN tip IS NOT NULL THEN greatest(1, tip - 5064) END AS fresh_start
    FROM jobs
)
SELECT job, tip, confirmed_tip, resume_from, fresh_start,
    count(DISTINCT block_number) FILTER (block_number BETWEEN coalesce(resume_from, fresh_start) AND confirmed_tip)
        AS pending_blocks,
    count(DISTINCT block_number) FILTER (block_number > confirmed_tip) AS unconfirmed_blocks
FROM plans LEFT JOIN raw_blocks USING (chain)
GROUP BY ALL
