SELECT severity, count(*) AS events, ((2000 * count(*) + all_events) // (2 * all_events)) / 10 AS pct
FROM {{graded_events}}
GROUP BY severity, all_events
ORDER BY severity
