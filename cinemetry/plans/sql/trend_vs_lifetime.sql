WITH c AS (SELECT cust_id,
                  count(*) FILTER (WHERE day_id >= TIMESTAMP '2020-10-01' AND day_id < TIMESTAMP '2021-01-01' AND discount_percent > 0) AS dr,
                  count(*) FILTER (WHERE day_id >= TIMESTAMP '2020-10-01' AND day_id < TIMESTAMP '2021-01-01') AS vr,
                  count(*) FILTER (WHERE day_id >= TIMESTAMP '2019-01-01' AND day_id < TIMESTAMP '2021-01-01' AND discount_percent > 0) AS dl,
                  count(*) FILTER (WHERE day_id >= TIMESTAMP '2019-01-01' AND day_id < TIMESTAMP '2021-01-01') AS vl
           FROM custsales GROUP BY cust_id)
SELECT cust_id,
       CASE WHEN vr > 0 AND vl > 0 AND dr * vl > dl * vr THEN 'up'
            WHEN vr > 0 AND vl > 0 AND dr * vl < dl * vr THEN 'down' ELSE 'flat' END AS trend
FROM c
