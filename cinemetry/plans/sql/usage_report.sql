WITH g AS (
       SELECT acct_name, month_end_date, loaded_at, usage_payload,
              date_trunc('month', month_end_date - INTERVAL 1 DAY)::DATE AS usage_month
       FROM usage_snapshots
       WHERE usage_payload IS NOT NULL AND json_valid(usage_payload)
         AND json_type(usage_payload) = 'OBJECT' AND json_type(usage_payload, '$.items') = 'ARRAY'),
     i AS (
       SELECT unnest(json_extract(usage_payload, '$.items[*]')) AS e
       FROM (SELECT * FROM g QUALIFY row_number() OVER (
               PARTITION BY acct_name, usage_month ORDER BY month_end_date DESC, loaded_at DESC, usage_payload DESC) = 1))
SELECT date_trunc('month', TRY_CAST(e->>'timeUsageStarted' AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE AS usage_month,
       e->>'tenantName' AS tenant,
       array_to_string(string_split(e->>'compartmentPath', '/')[1:4], '/') AS compartment,
       e->>'region' AS region, e->>'skuName' AS sku, e->>'unit' AS unit,
       sum(TRY_CAST(e->>'computedQuantity' AS DECIMAL(28, 10)))::DECIMAL(38, 10) AS quantity
FROM i
WHERE e->>'region' IN ('eu-central-1x', 'us-east-1x') AND coalesce(e->>'skuName' <> 'SUPPORT_PLAN', true)
  AND NOT coalesce(list_contains(list_transform(json_extract(e, '$.tags[*]'),
        lambda t: (t->>'namespace') || '/' || (t->>'key') || '/' || (t->>'value')), 'ops/costcenter/cc3'), false)
GROUP BY ALL
