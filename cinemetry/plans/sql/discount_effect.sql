WITH s AS (SELECT cust_id, discount_type, day_id::DATE AS d, list_price > 0 AND discount_percent = 0 AS full_price FROM custsales),
     later AS (
       SELECT a.cust_id, a.d, min(b.d) AS next_d
       FROM (SELECT DISTINCT cust_id, d FROM s) a
       JOIN (SELECT DISTINCT cust_id, d FROM s WHERE full_price) b ON a.cust_id = b.cust_id AND b.d BETWEEN a.d + 1 AND a.d + 30
       GROUP BY ALL)
SELECT discount_type, count(*) AS sales, count(next_d) AS followed, count(next_d) / count(*) AS follow_rate, avg(next_d - s.d) AS avg_days
FROM s LEFT JOIN later ON later.cust_id = s.cust_id AND later.d = s.d
WHERE s.d <= (SELECT max(d) FROM s) - 30
GROUP BY discount_type
