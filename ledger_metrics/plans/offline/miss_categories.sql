SELECT miss_category, count(*) AS events, avg(shortfall_pct) AS avg_shortfall_pct
FROM {{graded_events}}
GROUP BY miss_category
ORDER BY miss_category
