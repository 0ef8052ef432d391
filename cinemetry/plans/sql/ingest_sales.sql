SELECT *, list_price - list_price * discount_percent AS actual_price,
       CASE WHEN day_id < TIMESTAMP '2019-01-01' THEN DATE '2018-12-01'
            ELSE date_trunc('month', day_id)::DATE END AS month_start
FROM custsales
