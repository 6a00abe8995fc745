-- The newest rows, the consensus ones marked by whether a newest domain row links to them.
WITH newest AS {{newest_rows}}
SELECT *,
    CASE WHEN chain = 'consensus' THEN hash IN (
        SELECT consensus_block_hash FROM newest WHERE chain = 'domain' AND consensus_block_hash IS NOT NULL
    ) END AS connected
FROM newest
