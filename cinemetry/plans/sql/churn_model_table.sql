WITH s AS (
       SELECT *, (2020 * 12 + 12) - (year(day_id) * 12 + month(day_id)) + 1 AS m,
              list_price - list_price * discount_percent AS price FROM custsales),
     a AS (
       SELECT cust_id,
              count(*) FILTER (WHERE m = 1) AS t1, count(*) FILTER (WHERE m = 2) AS t2, count(*) FILTER (WHERE m = 3) AS t3, count(*) FILTER (WHERE m = 4) AS t4, count(*) FILTER (WHERE m = 5) AS t5, count(*) FILTER (WHERE m = 6) AS t6, count(*) FILTER (WHERE m = 7) AS t7, count(*) FILTER (WHERE m = 8) AS t8,
              coalesce(sum(price) FILTER (WHERE m = 3), 0) AS s3,
              coalesce(sum(price) FILTER (WHERE m = 4), 0) AS s4,
              coalesce(sum(price) FILTER (WHERE m = 5), 0) AS s5,
              coalesce(sum(price) FILTER (WHERE m = 6), 0) AS s6,
              coalesce(sum(price) FILTER (WHERE m = 7), 0) AS s7,
              coalesce(sum(price) FILTER (WHERE m = 8), 0) AS s8,
              avg(discount_percent) FILTER (WHERE m = 3) AS d3,
              avg(discount_percent) FILTER (WHERE m BETWEEN 3 AND 11) AS d3_11,
              avg(discount_percent) FILTER (WHERE m BETWEEN 3 AND 5) AS d3_5,
              avg(discount_percent) FILTER (WHERE m BETWEEN 6 AND 8) AS d6_8,
              avg(discount_percent) FILTER (WHERE m BETWEEN 6 AND 11) AS d6_11,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 1) AS genre_action,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 2) AS genre_adventure,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 3) AS genre_animation,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 4) AS genre_biography,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 5) AS genre_comedy,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 6) AS genre_crime,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 7) AS genre_documentary,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 8) AS genre_drama,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 9) AS genre_family,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 10) AS genre_fantasy,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 11) AS genre_film_noir,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 12) AS genre_history,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 13) AS genre_horror,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 15) AS genre_musical,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 16) AS genre_mystery,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 17) AS genre_news,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 18) AS genre_reality_tv,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 19) AS genre_romance,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 20) AS genre_sci_fi,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 21) AS genre_sport,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 22) AS genre_thriller,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 23) AS genre_war,
              count(*) FILTER (WHERE m >= 3 AND genre_id = 24) AS genre_western
       FROM s GROUP BY cust_id),
     person AS (
       SELECT * FROM customer_contact
       QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY last_name DESC NULLS LAST, first_name DESC NULLS LAST,
         city DESC NULLS LAST, email DESC NULLS LAST, loc_lat DESC NULLS LAST, loc_long DESC NULLS LAST,
         yrs_customer DESC NULLS LAST) = 1)
SELECT a.cust_id,
       (t1 = 0 AND t3 > 0 AND t4 > 0 AND t5 > 0 AND t6 > 0 AND t7 > 0 AND t8 > 0)::INT AS is_churner,
       e.age, p.city, e.credit_balance, e.education, p.email, p.first_name, e.gender, e.household_size, e.income_level,
       e.job_type, p.last_name, p.loc_lat, p.loc_long, e.marital_status, p.yrs_customer, e.yrs_residence,
       a.genre_action, a.genre_adventure, a.genre_animation, a.genre_biography, a.genre_comedy, a.genre_crime,
       a.genre_documentary, a.genre_drama, a.genre_family, a.genre_fantasy, a.genre_film_noir, a.genre_history,
       a.genre_horror, a.genre_musical, a.genre_mystery, a.genre_news, a.genre_reality_tv, a.genre_romance,
       a.genre_sci_fi, a.genre_sport, a.genre_thriller, a.genre_war, a.genre_western,
       t3 AS agg_ntrans_m3, t4 AS agg_ntrans_m4, t5 AS agg_ntrans_m5, t6 AS agg_ntrans_m6,
       s3 AS agg_sales_m3, s4 AS agg_sales_m4, s5 AS agg_sales_m5, s6 AS agg_sales_m6,
       d3 AS avg_disc_m3, d3_11 AS avg_disc_m3_11, d3_5 AS avg_disc_m3_5,
       (t3 + t4 + t5) / 3.0 AS avg_ntrans_m3_5, (s3 + s4 + s5) / 3.0 AS avg_sales_m3_5,
       CASE WHEN d6_11 <> 0 THEN 100 * (d3_5 - d6_11) / d6_11 END AS disc_pct_dif_m3_5_m6_11,
       CASE WHEN d6_8 <> 0 THEN 100 * (d3_5 - d6_8) / d6_8 END AS disc_pct_dif_m3_5_m6_8,
       CASE WHEN s6 + s7 + s8 <> 0 THEN 100 * ((s3 + s4 + s5) - (s6 + s7 + s8)) / (s6 + s7 + s8) END AS sales_pct_dif_m3_5_m6_8,
       CASE WHEN t6 + t7 + t8 <> 0 THEN 100.0 * ((t3 + t4 + t5) - (t6 + t7 + t8)) / (t6 + t7 + t8) END AS trans_pct_dif_m3_5_m6_8
FROM a JOIN person p ON p.cust_id = a.cust_id JOIN customer_extension e ON e.cust_id = a.cust_id
