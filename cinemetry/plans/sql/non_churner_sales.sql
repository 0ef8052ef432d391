WITH s AS (SELECT cust_id, (2020 * 12 + 12) - (year(day_id) * 12 + month(day_id)) + 1 AS m FROM custsales),
     c AS (SELECT cust_id FROM s GROUP BY cust_id
           HAVING count(*) FILTER (WHERE m = 1) = 0 AND count(*) FILTER (WHERE m = 3) > 0 AND count(*) FILTER (WHERE m = 4) > 0 AND count(*) FILTER (WHERE m = 5) > 0
              AND count(*) FILTER (WHERE m = 6) > 0 AND count(*) FILTER (WHERE m = 7) > 0 AND count(*) FILTER (WHERE m = 8) > 0)
SELECT * FROM custsales WHERE cust_id NOT IN (SELECT cust_id FROM c)
