SELECT domain_id, longevity, count(*) AS bundle_count, count(*) FILTER (age > longevity) AS stale_bundles,
    count(DISTINCT operator_id) FILTER (age > longevity) AS stale_operators, stale_bundles / bundle_count AS stale_share
FROM (SELECT *, unnest([1, 2, 3, 5, 8, 13])::BIGINT AS longevity FROM {{dated_bundles}})
GROUP BY 1, 2
