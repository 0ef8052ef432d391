WITH s AS (SELECT cust_id, (2020 * 12 + 12) - (year(day_id) * 12 + month(day_id)) + 1 AS m FROM custsales),
     c AS (SELECT cust_id, count(*) FILTER (WHERE m = 1) AS m1, count(*) FILTER (WHERE m = 3) AS m3, count(*) FILTER (WHERE m = 4) AS m4,
                  count(*) FILTER (WHERE m = 5) AS m5, count(*) FILTER (WHERE m = 6) AS m6, count(*) FILTER (WHERE m = 7) AS m7, count(*) FILTER (WHERE m = 8) AS m8
           FROM s GROUP BY cust_id)
SELECT cust_id, CASE WHEN m1 = 0 AND m3 > 0 AND m4 > 0 AND m5 > 0 AND m6 > 0 AND m7 > 0 AND m8 > 0
                     THEN 1 ELSE 0 END::INT AS is_churner
FROM c
