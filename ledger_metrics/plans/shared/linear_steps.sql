-- The raw blocks that have a time and follow a parent that has one.
WITH timed AS (SELECT * FROM {{decoded_blocks}} WHERE timestamp_ms IS NOT NULL)
SELECT child.*,
    child.timestamp_ms - parent.timestamp_ms AS delta_since_parent_ms,
    strftime(epoch_ms(child.timestamp_ms), '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp_utc,
    epoch_ms(child.timestamp_ms)::DATE AS date
FROM timed AS child
JOIN timed AS parent
    ON parent.chain = child.chain AND parent.block_number = child.block_number - 1 AND parent.hash = child.parent_hash
