WITH c AS (SELECT cust_id,
                  count(*) FILTER (WHERE day_id >= TIMESTAMP '2020-09-01' AND day_id < TIMESTAMP '2021-01-01') AS vr,
                  count(*) FILTER (WHERE day_id >= TIMESTAMP '2020-09-01' AND day_id < TIMESTAMP '2021-01-01'
                           AND list_price - list_price * discount_percent > 0) AS pr,
                  count(*) FILTER (WHERE day_id >= TIMESTAMP '2020-09-01' AND day_id < TIMESTAMP '2021-01-01' AND discount_percent > 0) AS dr,
                  count(*) FILTER (WHERE day_id >= TIMESTAMP '2019-01-01' AND day_id < TIMESTAMP '2021-01-01') AS vl,
                  count(*) FILTER (WHERE day_id >= TIMESTAMP '2019-01-01' AND day_id < TIMESTAMP '2021-01-01'
                           AND list_price - list_price * discount_percent > 0) AS pl,
                  count(*) FILTER (WHERE day_id >= TIMESTAMP '2019-01-01' AND day_id < TIMESTAMP '2021-01-01' AND discount_percent > 0) AS dl
           FROM custsales GROUP BY cust_id),
     d AS (SELECT cust_id, pr * vl - pl * vr AS pn, dr * vl - dl * vr AS dn, vr * vl AS den FROM c)
SELECT cust_id,
       CASE WHEN den > 0 THEN (sign(pn) * ((abs(pn) * 200 + den) // (2 * den)) / 100)::DECIMAL(18, 2) END AS paid_ratio_trend,
       CASE WHEN den > 0 THEN (sign(dn) * ((abs(dn) * 200 + den) // (2 * den)) / 100)::DECIMAL(18, 2) END AS discount_ratio_trend
FROM d
