SELECT production_bucket, count(*) AS event_count, avg(shortfall) AS avg_shortfall
FROM {{graded_events}}
GROUP BY production_bucket
ORDER BY production_bucket
