WITH c AS (SELECT DISTINCT cust_id FROM custsales),
     m AS (SELECT range::INT AS month_no FROM range(0, 24)),
     s AS (SELECT cust_id, (year(day_id) - 2019) * 12 + month(day_id) - 1 AS month_no, count(*) AS v,
                  count(*) FILTER (WHERE list_price - list_price * discount_percent > 0) AS p,
                  count(*) FILTER (WHERE discount_percent > 0) AS d
           FROM custsales WHERE day_id >= TIMESTAMP '2019-01-01' AND day_id < TIMESTAMP '2021-01-01' GROUP BY ALL),
     g AS (SELECT c.cust_id, m.month_no, (DATE '2019-01-01' + to_months(m.month_no))::DATE AS month,
                  coalesce(s.v, 0) AS views, coalesce(s.p, 0) AS paid_views, coalesce(s.d, 0) AS discounted_views
           FROM c, m LEFT JOIN s ON s.cust_id = c.cust_id AND s.month_no = m.month_no),
     r AS (SELECT cust_id, month, paid_views AS p1, views AS v1,
                  sum(paid_views) OVER w3 AS p3, sum(views) OVER w3 AS v3,
                  sum(paid_views) OVER wl AS pl, sum(views) OVER wl AS vl
           FROM g WINDOW w3 AS (PARTITION BY cust_id ORDER BY month_no ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
                         wl AS (PARTITION BY cust_id ORDER BY month_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT cust_id, month,
       CASE WHEN v1 > 0 THEN ((p1 * 200 + v1) // (2 * v1) / 100)::DECIMAL(18, 2) END AS paid_ratio_1m,
       CASE WHEN v3 > 0 THEN ((p3 * 200 + v3) // (2 * v3) / 100)::DECIMAL(18, 2) END AS paid_ratio_3m,
       CASE WHEN vl > 0 THEN ((pl * 200 + vl) // (2 * vl) / 100)::DECIMAL(18, 2) END AS paid_ratio_life
FROM r
