WITH RECURSIVE seats AS (
    SELECT domain_id, epoch_index, operator_id, count(block_number) > 0 AS down
    FROM operator_epochs LEFT JOIN stored_offline_events USING (domain_id, epoch_index, operator_id)
    WHERE epoch_index <> 0
    GROUP BY 1, 2, 3
),
operators AS (SELECT operator_id, count(*) AS outages FROM seats WHERE down GROUP BY 1),
tied AS (
    SELECT one.operator_id, other.operator_id AS partner_id
    FROM seats AS one JOIN seats AS other USING (domain_id, epoch_index)
    WHERE one.operator_id <> other.operator_id AND (one.down OR other.down)
    GROUP BY 1, 2
    HAVING count(*) FILTER (one.down AND other.down) >= greatest(3, count(*) / 2)
),
reached(operator_id, member) AS (
    SELECT operator_id, operator_id FROM operators
    UNION
    SELECT reached.operator_id, partner_id FROM reached JOIN tied ON tied.operator_id = member
)
SELECT operator_id, outages, (SELECT count(*) FROM tied WHERE tied.operator_id = operators.operator_id) AS ties,
    min(member) AS group_id, count(*) AS group_size
FROM operators JOIN reached USING (operator_id)
GROUP BY operator_id, outages
