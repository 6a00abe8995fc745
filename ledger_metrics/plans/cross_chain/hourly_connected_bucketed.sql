FROM {{hourly_connected}}
ORDER BY hour, grp
