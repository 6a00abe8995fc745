SELECT operator_id, times_flagged,
    sign(hundredths) * ((abs(hundredths) + 5 * times_flagged) // (10 * times_flagged)) / 10 AS avg_shortfall_pct,
    ((2 * submitted + times_flagged) // (2 * times_flagged))::DOUBLE AS avg_submitted,
    ((2 * expected + times_flagged) // (2 * times_flagged))::DOUBLE AS avg_expected,
    first_flagged, last_flagged
FROM {{operator_sums}}
ORDER BY times_flagged DESC, operator_id
