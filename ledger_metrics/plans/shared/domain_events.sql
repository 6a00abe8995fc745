-- Each event of the domains section in a consensus block, with those data values that are numbers.
SELECT DISTINCT block_number, place - 1 AS event_index, event.method AS method,
    [
        CASE WHEN regexp_full_match(item, '[0-9]{1,15}') THEN item::BIGINT END
        FOR item IN [
            event.data[1], event.data[2], event.data[3],
            try(event.data[4] ->> '$.expectedBundles'), try(event.data[4] ->> '$.minRequiredBundles')
        ]
    ] AS numbers
FROM (
    SELECT block_number, unnest(events) AS event, generate_subscripts(events, 1) AS place
    FROM raw_blocks
    WHERE chain = 'consensus'
)
WHERE event.section = 'domains'
