SELECT day, offline_events AS daily_count, avg(offline_events) OVER (ORDER BY day ROWS 6 PRECEDING) AS rolling_7d_avg
FROM {{offline_daily}}
ORDER BY day
