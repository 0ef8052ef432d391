WITH c AS (SELECT DISTINCT cust_id FROM custsales),
     m AS (SELECT range::INT AS month_no FROM range(0, 24)),
     s AS (SELECT cust_id, (year(day_id) - 2019) * 12 + month(day_id) - 1 AS month_no, count(*) AS v,
                  count(*) FILTER (WHERE list_price - list_price * discount_percent > 0) AS p,
                  count(*) FILTER (WHERE discount_percent > 0) AS d
           FROM custsales WHERE day_id >= TIMESTAMP '2019-01-01' AND day_id < TIMESTAMP '2021-01-01' GROUP BY ALL),
     g AS (SELECT c.cust_id, m.month_no, (DATE '2019-01-01' + to_months(m.month_no))::DATE AS month,
                  coalesce(s.v, 0) AS views, coalesce(s.p, 0) AS paid_views, coalesce(s.d, 0) AS discounted_views
           FROM c, m LEFT JOIN s ON s.cust_id = c.cust_id AND s.month_no = m.month_no)
SELECT cust_id, month,
       (sum(views) OVER w)::BIGINT AS views_3m,
       (sum(paid_views) OVER w)::BIGINT AS paid_3m,
       (sum(discounted_views) OVER w)::BIGINT AS discounted_3m
FROM g WINDOW w AS (PARTITION BY cust_id ORDER BY month_no ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
