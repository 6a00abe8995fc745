SELECT domain_id, epoch_index, operator_id, submitted, mu, whole_mu AS expected_bundles,
    coalesce(whole_mu >= 10, false) AS checked,
    CASE WHEN checked THEN floor(mu - sqrt(2 * mu * ln(100)))::BIGINT END AS min_required_bundles,
    coalesce(submitted < min_required_bundles, false) AS flagged
FROM {{stake_chances}}
