WITH g AS (
       SELECT acct_name, month_end_date, loaded_at, usage_payload
       FROM usage_snapshots
       WHERE usage_payload IS NOT NULL AND json_valid(usage_payload)
         AND json_type(usage_payload) = 'OBJECT' AND json_type(usage_payload, '$.items') = 'ARRAY'),
     counted AS (
       SELECT * FROM g
       QUALIFY row_number() OVER (
         PARTITION BY acct_name, date_trunc('month', month_end_date - INTERVAL 1 DAY)
         ORDER BY month_end_date DESC, loaded_at DESC, usage_payload DESC) = 1),
     i AS (
       SELECT acct_name, unnest(json_extract(usage_payload, '$.items[*]')) AS e FROM counted),
     items AS (
       SELECT acct_name, e->>'resourceId' AS resource_id, e->>'compartmentPath' AS compartment_path,
              e->>'skuName' AS sku, e->>'unit' AS unit,
              (TRY_CAST(e->>'timeUsageStarted' AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS started,
              TRY_CAST(e->>'computedQuantity' AS DECIMAL(28, 10)) AS quantity
       FROM i)
SELECT acct_name, date_trunc('month', started)::DATE AS usage_month,
       CASE WHEN compartment_path IS NULL THEN NULL
            ELSE array_to_string(list_slice(string_split(compartment_path, '/'), 1, 2), '/') END AS compartment,
       sku, unit, sum(quantity)::DECIMAL(38, 10) AS quantity
FROM items
WHERE started >= TIMESTAMP '2022-01-01' AND started < TIMESTAMP '2023-01-01'
GROUP BY ALL
