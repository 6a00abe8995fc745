-- The stored consensus rows from the lowest to the highest linked height.
SELECT *, hash IN {{stored_links}} AS connected
FROM stored_block_times
WHERE chain = 'consensus'
QUALIFY block_number BETWEEN min(block_number) FILTER (hash IN {{stored_links}}) OVER ()
    AND max(block_number) FILTER (hash IN {{stored_links}}) OVER ()
