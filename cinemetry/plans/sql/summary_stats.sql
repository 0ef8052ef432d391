WITH v AS (
       SELECT 'age' AS column_name, age::DOUBLE AS x FROM customer_extension
       UNION ALL SELECT 'income', income::DOUBLE FROM customer_extension
       UNION ALL SELECT 'credit_balance', credit_balance::DOUBLE FROM customer_extension
       UNION ALL SELECT 'commute_distance', commute_distance::DOUBLE FROM customer_extension)
SELECT column_name, count(*)::BIGINT AS rows,
       CASE WHEN count(x) > 0 THEN count(x) END::BIGINT AS non_null,
       trunc(avg(x))::BIGINT AS mean_trunc, min(x) AS min, max(x) AS max, median(x)::DOUBLE AS median
FROM v GROUP BY column_name
