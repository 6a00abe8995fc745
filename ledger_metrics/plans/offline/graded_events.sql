-- Each event with its band on the four severity scales: the lowest one whose upper bound it stays within.
WITH bands(scale, label, bound) AS (
    VALUES
        ('shortfall', '0-10% shortfall', 10),
        ('shortfall', '10-25% shortfall', 25),
        ('shortfall', '25-50% shortfall', 50),
        ('shortfall', '50-75% shortfall', 75),
        ('shortfall', '75%+ shortfall', NULL),
        ('severity', '< 10% shortfall', 10),
        ('severity', '10-25% shortfall', 25),
        ('severity', '25-50% shortfall', 50),
        ('severity', '50%+ shortfall', NULL),
        ('production', '< 25% of expected', 0.25),
        ('production', '25-50% of expected', 0.5),
        ('production', '50-75% of expected', 0.75),
        ('production', '75%+ of expected (marginal miss)', NULL),
        ('miss', 'marginal (1-2 bundles)', 2),
        ('miss', 'moderate (3-5 bundles)', 5),
        ('miss', 'significant (6-10 bundles)', 10),
        ('miss', 'severe (10+ bundles)', NULL)
)
SELECT events.*, severity_bucket, miss_category,
    if(submitted_bundles = 0, '0 bundles (offline)', severity_band) AS severity,
    if(submitted_bundles = 0, '0 bundles (completely offline)', production_band) AS production_bucket,
    count(*) OVER () AS all_events
FROM stored_offline_events AS events, LATERAL (
    SELECT first(label ORDER BY bound) FILTER (scale = 'shortfall') AS severity_bucket,
        first(label ORDER BY bound) FILTER (scale = 'severity') AS severity_band,
        first(label ORDER BY bound) FILTER (scale = 'production') AS production_band,
        first(label ORDER BY bound) FILTER (scale = 'miss') AS miss_category
    FROM bands
    WHERE bound IS NULL OR CASE scale
        WHEN 'production' THEN submitted_bundles < bound * expected_bundles
        WHEN 'miss' THEN shortfall <= bound
        ELSE shortfall_pct < bound
    END
)
