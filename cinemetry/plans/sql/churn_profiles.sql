WITH label AS (
       WITH s AS (SELECT cust_id, (2020 * 12 + 12) - (year(day_id) * 12 + month(day_id)) + 1 AS m FROM custsales),
            c AS (SELECT cust_id, count(*) FILTER (WHERE m = 1) AS m1, count(*) FILTER (WHERE m = 3) AS m3, count(*) FILTER (WHERE m = 4) AS m4,
                         count(*) FILTER (WHERE m = 5) AS m5, count(*) FILTER (WHERE m = 6) AS m6, count(*) FILTER (WHERE m = 7) AS m7, count(*) FILTER (WHERE m = 8) AS m8
                  FROM s GROUP BY cust_id)
       SELECT cust_id, CASE WHEN m1 = 0 AND m3 > 0 AND m4 > 0 AND m5 > 0 AND m6 > 0 AND m7 > 0 AND m8 > 0
                            THEN 1 ELSE 0 END::INT AS is_churner
       FROM c
       ),
     band AS (
       SELECT cust_id, age,
              CASE WHEN age > 75 THEN 'Silent Generation'
                   WHEN age BETWEEN 57 AND 75 THEN 'Boomer'
                   WHEN age BETWEEN 41 AND 56 THEN 'Gen X'
                   WHEN age BETWEEN 25 AND 40 THEN 'Millenials'
                   WHEN age BETWEEN 9 AND 24 THEN 'Gen Z' END AS age_range
       FROM customer_extension
       ),
     c AS (SELECT e.*, age_range, is_churner FROM customer_extension e JOIN label USING (cust_id) JOIN band USING (cust_id)),
     a AS (
       SELECT cust_id, is_churner, unnest(['age_range', 'education', 'gender', 'job_type', 'marital_status', 'rent_own',
                                           'new_job', 'experienced', 'new_home', 'short_of_money']) AS name,
              unnest([age_range, lower(trim(education)), lower(trim(gender)), lower(trim(job_type)), lower(trim(marital_status)),
                      lower(trim(rent_own)), (yrs_current_employer < 4)::VARCHAR, (work_experience > 5)::VARCHAR,
                      (yrs_residence < 6)::VARCHAR, (insuff_funds_incidents > 0)::VARCHAR]) AS value
       FROM c),
     v AS (SELECT cust_id, is_churner, name, name || '=' || value AS part FROM a WHERE value IS NOT NULL),
     p AS (
       SELECT is_churner, part AS profile FROM v
       UNION ALL
       SELECT x.is_churner, x.part || '; ' || y.part FROM v x JOIN v y ON x.cust_id = y.cust_id AND x.name < y.name
       UNION ALL
       SELECT x.is_churner, x.part || '; ' || y.part || '; ' || z.part
       FROM v x JOIN v y ON x.cust_id = y.cust_id AND x.name < y.name JOIN v z ON y.cust_id = z.cust_id AND y.name < z.name)
SELECT profile, count(*) AS customers, sum(is_churner)::BIGINT AS churners, avg(is_churner) AS churn_rate,
       avg(is_churner) / (SELECT avg(is_churner) FROM c) AS lift
FROM p GROUP BY profile
HAVING sum(is_churner) > 0 AND sum(is_churner) * 10 >= (SELECT sum(is_churner) FROM c)
