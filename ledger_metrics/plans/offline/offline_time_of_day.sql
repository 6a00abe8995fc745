SELECT hour_of_day AS hour_utc, offline_events AS events, unique_operators FROM {{offline_by_hour}}
ORDER BY hour_utc
