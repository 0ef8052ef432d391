SELECT cust_id,
       count(*) FILTER (WHERE genre_id IN (1, 2, 6, 20, 22)) AS action_adventure,
       count(*) FILTER (WHERE genre_id IN (3, 9, 15)) AS family_friendly,
       count(*) FILTER (WHERE genre_id IN (6, 7, 13)) AS docu_crime,
       count(*) FILTER (WHERE genre_id IN (8, 19)) AS drama_romance
FROM custsales
GROUP BY cust_id
