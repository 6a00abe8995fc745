SELECT min(block_number) AS min_bn, max(block_number) AS max_bn,
    strftime(epoch_ms(min(timestamp_ms)), '%Y-%m-%dT%H:%M:%S.%gZ') AS first_utc,
    strftime(epoch_ms(max(timestamp_ms)), '%Y-%m-%dT%H:%M:%S.%gZ') AS last_utc,
    (SELECT min(block_number) FROM stored_block_times WHERE chain = 'domain') AS min_domain_bn,
    (SELECT max(block_number) FROM stored_block_times WHERE chain = 'domain') AS max_domain_bn
FROM stored_block_times
WHERE chain = 'consensus' AND hash IN {{stored_links}}
