WITH s AS (
       SELECT make_date(2020, month(day_id), 1) AS month, g.short_name AS segment, n.name AS genre, year(day_id) AS y,
              list_price - list_price * discount_percent AS price
       FROM custsales c
       LEFT JOIN customer_extension e ON e.cust_id = c.cust_id
       LEFT JOIN customer_segment g ON g.segment_id = e.segment_id
       LEFT JOIN genre n ON n.genre_id = c.genre_id
       WHERE year(day_id) IN (2019, 2020)),
     r AS (
       SELECT month, CASE WHEN grouping(segment) = 1 THEN 'All' ELSE segment END AS customer_segment,
              CASE WHEN grouping(genre) = 1 THEN 'All' ELSE genre END AS genre,
              count(*) FILTER (WHERE y = 2020) AS views, count(*) FILTER (WHERE y = 2019) AS views_prior_year,
              coalesce(sum(price) FILTER (WHERE y = 2020), 0) AS sales,
              coalesce(sum(price) FILTER (WHERE y = 2019), 0) AS sales_prior_year
       FROM s GROUP BY GROUPING SETS ((month, segment, genre), (month, segment), (month, genre), (month)))
SELECT month, customer_segment, genre, views, views_prior_year,
       CASE WHEN views_prior_year > 0 THEN
         sign(views - views_prior_year) * ((abs(views - views_prior_year) * 2000 + views_prior_year) // (2 * views_prior_year)) / 10.0
       END AS views_change_pct, sales, sales_prior_year
FROM r
