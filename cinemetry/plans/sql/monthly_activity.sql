WITH c AS (SELECT DISTINCT cust_id FROM custsales),
     m AS (SELECT range::INT AS month_offset FROM range(1, 15)),
     s AS (
       SELECT cust_id,
              (2020 * 12 + 12) - (year(day_id) * 12 + month(day_id)) + 1 AS month_offset,
              count(*) AS views,
              count(*) FILTER (WHERE list_price - list_price * discount_percent > 0) AS paid_views,
              count(*) FILTER (WHERE discount_percent > 0) AS discounted_views
       FROM custsales GROUP BY ALL)
SELECT c.cust_id, m.month_offset,
       coalesce(s.views, 0)::BIGINT AS views,
       coalesce(s.paid_views, 0)::BIGINT AS paid_views,
       coalesce(s.discounted_views, 0)::BIGINT AS discounted_views
FROM c, m
LEFT JOIN s ON s.cust_id = c.cust_id AND s.month_offset = m.month_offset
