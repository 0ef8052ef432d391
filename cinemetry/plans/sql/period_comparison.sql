WITH s AS (SELECT *, (2020 * 12 + 12) - (year(day_id) * 12 + month(day_id)) + 1 AS m,
                  list_price - list_price * discount_percent AS price FROM custsales),
     a AS (SELECT cust_id,
                  count(*) FILTER (WHERE m = 3) AS t3, count(*) FILTER (WHERE m = 4) AS t4, count(*) FILTER (WHERE m = 5) AS t5, count(*) FILTER (WHERE m = 6) AS t6,
                  count(*) FILTER (WHERE m = 7) AS t7, count(*) FILTER (WHERE m = 8) AS t8,
                  coalesce(sum(price) FILTER (WHERE m = 3), 0) AS s3, coalesce(sum(price) FILTER (WHERE m = 4), 0) AS s4,
                  coalesce(sum(price) FILTER (WHERE m = 5), 0) AS s5, coalesce(sum(price) FILTER (WHERE m = 6), 0) AS s6,
                  coalesce(sum(price) FILTER (WHERE m = 7), 0) AS s7, coalesce(sum(price) FILTER (WHERE m = 8), 0) AS s8,
                  avg(discount_percent) FILTER (WHERE m = 3) AS avg_disc_m3
           FROM s GROUP BY cust_id)
SELECT cust_id, t3::BIGINT AS agg_ntrans_m3, t4::BIGINT AS agg_ntrans_m4, t5::BIGINT AS agg_ntrans_m5,
       t6::BIGINT AS agg_ntrans_m6, s3 AS agg_sales_m3, s4 AS agg_sales_m4, s5 AS agg_sales_m5, s6 AS agg_sales_m6,
       (t3 + t4 + t5) / 3.0 AS avg_ntrans_m3_5, (s3 + s4 + s5) / 3.0 AS avg_sales_m3_5, avg_disc_m3,
       CASE WHEN t6 + t7 + t8 <> 0 THEN 100.0 * ((t3 + t4 + t5) - (t6 + t7 + t8)) / (t6 + t7 + t8) END AS trans_pct_dif_m3_5_m6_8,
       CASE WHEN s6 + s7 + s8 <> 0 THEN 100.0 * ((s3 + s4 + s5) - (s6 + s7 + s8)) / (s6 + s7 + s8) END AS sales_pct_dif_m3_5_m6_8
FROM a
