WITH c AS (SELECT cust_id,
                  count(*) FILTER (WHERE day_id >= TIMESTAMP '2020-12-01' AND day_id < TIMESTAMP '2021-01-01') AS mv,
                  count(*) FILTER (WHERE day_id >= TIMESTAMP '2019-01-01' AND day_id < TIMESTAMP '2021-01-01') AS t
           FROM custsales GROUP BY cust_id)
SELECT cust_id, mv::BIGINT AS month_views, (t - mv) / 23.0 AS other_avg, mv * 23 < t - mv AS declining
FROM c
