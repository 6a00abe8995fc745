-- The buffer is the margin between what an operator is expected to submit and what it must.
SELECT avg(expected_bundles) AS avg_expected, avg(min_required_bundles) AS avg_threshold,
    avg(buffer) AS avg_buffer_size,
    avg(100 * buffer / expected_bundles) FILTER (expected_bundles <> 0) AS avg_buffer_pct
FROM (SELECT *, expected_bundles - min_required_bundles AS buffer FROM stored_offline_events)
