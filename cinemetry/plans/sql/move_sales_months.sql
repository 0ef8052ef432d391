WITH aa AS (SELECT cust_id, count(*) FILTER (WHERE genre_id IN (1, 2, 6, 20, 22)) AS n FROM custsales GROUP BY cust_id),
     profile AS (
       SELECT e.cust_id FROM customer_extension e LEFT JOIN aa ON aa.cust_id = e.cust_id
       WHERE e.age BETWEEN 28 AND 40 AND e.yrs_current_employer < 4 AND e.work_experience > 5
         AND e.yrs_residence < 6 AND e.insuff_funds_incidents > 0 AND coalesce(aa.n, 0) > 25),
     moved AS (
       SELECT * REPLACE (
                CASE WHEN cust_id IN (SELECT cust_id FROM profile)
                          AND day_id >= TIMESTAMP '2020-12-01' AND day_id < TIMESTAMP '2021-01-01'
                     THEN day_id - INTERVAL 1 MONTH ELSE day_id END AS day_id)
       FROM custsales)
SELECT *, CASE WHEN day_id < TIMESTAMP '2019-01-01' THEN DATE '2018-12-01'
               ELSE date_trunc('month', day_id)::DATE END AS month_start
FROM moved
