WITH s AS (SELECT *, (2020 * 12 + 12) - (year(day_id) * 12 + month(day_id)) + 1 AS m FROM custsales)
SELECT cust_id,
       sum(CASE WHEN m = 1 THEN 1 END)::BIGINT AS views_m1,
       sum(CASE WHEN m = 2 THEN 1 END)::BIGINT AS views_m2,
       sum(CASE WHEN m = 3 THEN 1 END)::BIGINT AS views_m3,
       sum(CASE WHEN m = 4 THEN 1 END)::BIGINT AS views_m4,
       sum(CASE WHEN m = 5 THEN 1 END)::BIGINT AS views_m5,
       sum(CASE WHEN m = 6 THEN 1 END)::BIGINT AS views_m6,
       sum(CASE WHEN m BETWEEN 1 AND 3 THEN 1 END)::BIGINT AS recent_views,
       sum(CASE WHEN m BETWEEN 1 AND 3 AND genre_id IN (1, 2, 6, 20, 22) THEN 1 END)::BIGINT AS recent_action_adventure
FROM s
GROUP BY cust_id
