SELECT operator_id, times_flagged, submitted / times_flagged AS avg_submitted, expected / times_flagged AS avg_expected,
    required / times_flagged AS avg_threshold, 100 * rates / rated AS avg_production_rate_pct
FROM {{operator_sums}}
ORDER BY times_flagged DESC, operator_id
