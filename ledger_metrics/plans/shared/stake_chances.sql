-- Each operator and epoch once, with its chance to win a slot and its expected bundles.
WITH seats AS (
    SELECT *, sum(stake::HUGEINT) OVER (PARTITION BY domain_id, epoch_index) AS total
    FROM (SELECT DISTINCT * FROM operator_epochs)
),
odds AS (SELECT *, least(b_num * stake::HUGEINT, b_den * total) AS wins, nullif(b_den * total, 0) AS draws FROM seats)
SELECT *,
    coalesce(submitted_bundles, 0) AS submitted,
    stake::DOUBLE / nullif(total, 0) AS share,
    wins / draws AS win,
    (slots * wins // draws)::BIGINT AS whole_mu,
    whole_mu + (slots * wins % draws) / draws AS mu
FROM odds
