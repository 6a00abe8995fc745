WITH targets AS (SELECT unnest([10, 20, 100, 1000, 10000])::BIGINT AS one_in),
tested AS (
    SELECT *, floor(mu - sqrt(2 * mu * ln(one_in)))::BIGINT AS r
    FROM targets LEFT JOIN {{stake_chances}} AS seat ON whole_mu >= 10
)
SELECT one_in, count(r) AS checked_rows, count(*) FILTER (submitted < r) AS flagged_rows,
    count(DISTINCT operator_id) FILTER (submitted < r) AS flagged_operators,
    coalesce(sum(list_sum([
        exp(lgamma(slots + 1) - lgamma(k + 1) - lgamma(slots - k + 1) + k * ln(win) + (slots - k) * ln(1 - win))
        FOR k IN range(if(win < 1, r, 0))
    ])), 0) AS expected_false_flags
FROM tested
GROUP BY one_in
