SELECT cust_id, age,
       CASE WHEN age > 75 THEN 'Silent Generation'
            WHEN age BETWEEN 57 AND 75 THEN 'Boomer'
            WHEN age BETWEEN 41 AND 56 THEN 'Gen X'
            WHEN age BETWEEN 25 AND 40 THEN 'Millenials'
            WHEN age BETWEEN 9 AND 24 THEN 'Gen Z' END AS age_range
FROM customer_extension
