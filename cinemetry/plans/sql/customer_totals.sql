SELECT cust_id,
       count(*) AS views,
       count(*) FILTER (WHERE list_price - list_price * discount_percent > 0) AS paid_views,
       count(*) FILTER (WHERE discount_percent > 0) AS discounted_views
FROM custsales
GROUP BY cust_id
