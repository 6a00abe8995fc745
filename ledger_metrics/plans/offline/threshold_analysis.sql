SELECT round(COLUMNS(*)::DECIMAL(30, 10), 1)::DOUBLE
FROM (SELECT * RENAME (avg_buffer_size AS avg_buffer) FROM {{threshold_parameters}})
