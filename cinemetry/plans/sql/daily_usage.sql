WITH g AS (
       SELECT acct_name, month_end_date, loaded_at, usage_payload
       FROM usage_snapshots
       WHERE usage_payload IS NOT NULL AND json_valid(usage_payload)
         AND json_type(usage_payload) = 'OBJECT' AND json_type(usage_payload, '$.items') = 'ARRAY'),
     c AS (
       SELECT *, date_trunc('month', month_end_date - INTERVAL 1 DAY)::DATE AS month FROM g
       QUALIFY row_number() OVER (PARTITION BY acct_name, month_end_date ORDER BY loaded_at DESC, usage_payload DESC) = 1),
     s AS (
       SELECT acct_name, month, month_end_date,
              coalesce(lag(month_end_date) OVER (PARTITION BY acct_name, month ORDER BY month_end_date), month) AS start
       FROM c),
     i AS (SELECT acct_name, month, month_end_date, unnest(json_extract(usage_payload, '$.items[*]')) AS e FROM c),
     t AS (
       SELECT acct_name, month, month_end_date, array_to_string(string_split(e->>'compartmentPath', '/')[1:4], '/') AS compartment,
              e->>'region' AS region, e->>'skuName' AS sku, upper(e->>'unit') AS unit,
              sum(TRY_CAST(e->>'computedQuantity' AS DECIMAL(28, 10))) AS total
       FROM i GROUP BY ALL),
     k AS (SELECT DISTINCT acct_name, month, compartment, region, sku, unit FROM t),
     f AS (
       SELECT k.*, s.month_end_date, s.start, coalesce(t.total, 0) AS total
       FROM k JOIN s USING (acct_name, month)
       LEFT JOIN t ON t.acct_name = k.acct_name AND t.month_end_date = s.month_end_date
         AND t.compartment IS NOT DISTINCT FROM k.compartment AND t.region IS NOT DISTINCT FROM k.region
         AND t.sku IS NOT DISTINCT FROM k.sku AND t.unit IS NOT DISTINCT FROM k.unit),
     d AS (
       SELECT *, total - coalesce(lag(total) OVER (
                PARTITION BY acct_name, month, compartment, region, sku, unit ORDER BY month_end_date), 0) AS change
       FROM f)
SELECT acct_name, unnest(generate_series(start, month_end_date - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day,
       compartment, region, sku, unit, change::DOUBLE / (month_end_date - start) AS quantity
FROM d
