-- Exact sums per operator, from which the three rankings take their means.
SELECT operator_id, count(*) AS times_flagged,
    sum(shortfall) AS missing, sum(shortfall_pct) AS percent,
    sum(shortfall_pct::DECIMAL(18, 2) * 100)::HUGEINT AS hundredths,
    sum(submitted_bundles) AS submitted, sum(expected_bundles) AS expected, sum(min_required_bundles) AS required,
    sum(submitted_bundles / nullif(expected_bundles, 0)) AS rates, count(nullif(expected_bundles, 0)) AS rated,
    min(timestamp_utc) AS first_flagged, max(timestamp_utc) AS last_flagged
FROM stored_offline_events
GROUP BY operator_id
