SELECT operator_id, times_flagged, missing / times_flagged AS avg_shortfall,
    percent / times_flagged AS avg_shortfall_pct,
    missing::BIGINT AS total_shortfall, first_flagged, last_flagged
FROM {{operator_sums}}
ORDER BY times_flagged DESC, operator_id
