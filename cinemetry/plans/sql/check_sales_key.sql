WITH r AS (SELECT *, count(*) AS k FROM custsales GROUP BY ALL)
SELECT cust_id, movie_id, day_id, sum(k)::BIGINT AS n, count(*)::BIGINT AS distinct_rows
FROM r GROUP BY cust_id, movie_id, day_id
HAVING sum(k) > 1 OR cust_id IS NULL OR movie_id IS NULL OR day_id IS NULL
