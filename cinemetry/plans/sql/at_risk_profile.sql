WITH aa AS (SELECT cust_id, count(*) FILTER (WHERE genre_id IN (1, 2, 6, 20, 22)) AS n FROM custsales GROUP BY cust_id)
SELECT e.cust_id, e.age, coalesce(aa.n, 0)::BIGINT AS action_adventure_views
FROM customer_extension e LEFT JOIN aa ON aa.cust_id = e.cust_id
WHERE e.age BETWEEN 28 AND 40 AND e.yrs_current_employer < 4 AND e.work_experience > 5
  AND e.yrs_residence < 6 AND e.insuff_funds_incidents > 0 AND coalesce(aa.n, 0) > 25
