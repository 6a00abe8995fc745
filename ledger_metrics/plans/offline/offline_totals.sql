SELECT * EXCLUDE (avg_shortfall_pct) FROM {{offline_quick_summary}}
