SELECT cust_id,
       count(*) FILTER (WHERE genre_id = 1) AS genre_action,
       count(*) FILTER (WHERE genre_id = 2) AS genre_adventure,
       count(*) FILTER (WHERE genre_id = 3) AS genre_animation,
       count(*) FILTER (WHERE genre_id = 4) AS genre_biography,
       count(*) FILTER (WHERE genre_id = 5) AS genre_comedy,
       count(*) FILTER (WHERE genre_id = 6) AS genre_crime,
       count(*) FILTER (WHERE genre_id = 7) AS genre_documentary,
       count(*) FILTER (WHERE genre_id = 8) AS genre_drama,
       count(*) FILTER (WHERE genre_id = 9) AS genre_family,
       count(*) FILTER (WHERE genre_id = 10) AS genre_fantasy,
       count(*) FILTER (WHERE genre_id = 11) AS genre_film_noir,
       count(*) FILTER (WHERE genre_id = 12) AS genre_history,
       count(*) FILTER (WHERE genre_id = 13) AS genre_horror,
       count(*) FILTER (WHERE genre_id = 14) AS genre_lifestyle,
       count(*) FILTER (WHERE genre_id = 15) AS genre_musical,
       count(*) FILTER (WHERE genre_id = 16) AS genre_mystery,
       count(*) FILTER (WHERE genre_id = 17) AS genre_news,
       count(*) FILTER (WHERE genre_id = 18) AS genre_reality_tv,
       count(*) FILTER (WHERE genre_id = 19) AS genre_romance,
       count(*) FILTER (WHERE genre_id = 20) AS genre_sci_fi,
       count(*) FILTER (WHERE genre_id = 21) AS genre_sport,
       count(*) FILTER (WHERE genre_id = 22) AS genre_thriller,
       count(*) FILTER (WHERE genre_id = 23) AS genre_war,
       count(*) FILTER (WHERE genre_id = 24) AS genre_western
FROM custsales
GROUP BY cust_id
