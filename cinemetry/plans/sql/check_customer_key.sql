WITH r AS (SELECT *, count(*) AS k FROM customer_contact GROUP BY ALL)
SELECT cust_id, sum(k)::BIGINT AS n, count(*)::BIGINT AS distinct_rows
FROM r GROUP BY cust_id HAVING sum(k) > 1
