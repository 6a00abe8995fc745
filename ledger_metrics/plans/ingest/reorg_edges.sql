SELECT chain, block_number, parent_hash,
    lag(block_number) OVER heights AS previous_number,
    lag(hash) OVER heights AS previous_hash,
    CASE
        WHEN previous_number <> block_number - 1 THEN 'gap'
        WHEN previous_hash <> parent_hash THEN 'parent_mismatch'
    END AS reason
FROM (SELECT DISTINCT chain, block_number, hash, parent_hash FROM raw_blocks)
WINDOW heights AS (PARTITION BY chain ORDER BY block_number)
QUALIFY reason IS NOT NULL
