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
SELECT i.acct_name, date_trunc('month', i.started)::DATE AS usage_month, i.resource_id, i.sku, i.unit,
       i.quantity, r.cross_charge_price, r.list_price,
       (i.quantity * r.cross_charge_price)::DECIMAL(38, 16) AS cross_charge_cost,
       (i.quantity * r.list_price)::DECIMAL(38, 16) AS list_cost
FROM items i
LEFT JOIN rate_card r ON upper(trim(r.resource_name)) = upper(trim(i.sku))
