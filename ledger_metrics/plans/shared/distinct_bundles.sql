SELECT DISTINCT * FROM bundles
