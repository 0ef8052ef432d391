WITH span AS (SELECT min(day_id)::DATE AS first, max(day_id)::DATE AS last FROM custsales
              WHERE day_id >= TIMESTAMP '2019-01-01'),
     days AS (SELECT unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS d FROM span)
SELECT d AS day_id, upper(strftime(d, '%A')) AS day_name, dayofweek(d)::INT + 1 AS day_of_week,
       dayofmonth(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year,
       ((dayofmonth(d) - 1) // 7 + 1)::INT AS week_of_month, ((dayofyear(d) - 1) // 7 + 1)::INT AS week_of_year,
       upper(strftime(d, '%B')) AS month_name, upper(strftime(d, '%b')) AS month_short_name,
       month(d)::INT AS month_of_year, 'Q' || quarter(d) || '-' || year(d) AS quarter_name,
       quarter(d)::INT AS quarter_of_year, year(d)::INT AS year_name
FROM days
