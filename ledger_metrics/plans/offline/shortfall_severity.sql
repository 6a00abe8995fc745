SELECT severity_bucket, count(*) AS event_count,
    ((20000 * count(*) + all_events) // (2 * all_events)) / 100 AS pct_of_total
FROM {{graded_events}}
GROUP BY severity_bucket, all_events
ORDER BY severity_bucket
