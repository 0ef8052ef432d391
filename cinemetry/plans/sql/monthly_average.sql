WITH n AS (SELECT cust_id, count(*) FILTER (WHERE day_id < TIMESTAMP '2021-01-01') AS n FROM custsales GROUP BY cust_id)
SELECT cust_id, ((n * 200 + 24) // 48 / 100)::DECIMAL(18, 2) AS avg_views
FROM (SELECT cust_id, n FROM n)
