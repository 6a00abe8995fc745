WITH hourly AS (
    SELECT avg(delta_since_parent_ms) FILTER (chain = 'consensus') AS c,
        avg(delta_since_parent_ms) FILTER (chain = 'domain') AS d, avg(connected::INT) AS p
    FROM {{marked_rows}}
    GROUP BY date_trunc('hour', epoch_ms(timestamp_ms))
),
fit AS (
    SELECT count(*) AS hours, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, regr_r2(y, x) AS r2,
        count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) AS holds
    FROM (SELECT ln(c / p) AS x, ln(d) AS y FROM hourly WHERE c > 0 AND d > 0 AND p > 0)
)
SELECT hours, if(holds, a, NULL) AS intercept, if(holds, b, NULL) AS slope, if(holds, r2, NULL) AS r_squared FROM fit
