SELECT avg(delta_since_parent_ms) AS avg_ms FROM {{spanned_rows}} WHERE NOT connected
