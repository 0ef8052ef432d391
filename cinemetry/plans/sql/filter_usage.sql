WITH g AS (
       SELECT acct_name, month_end_date, loaded_at, usage_payload
       FROM usage_snapshots
       WHERE usage_payload IS NOT NULL AND json_valid(usage_payload)
         AND json_type(usage_payload) = 'OBJECT' AND json_type(usage_payload, '$.items') = 'ARRAY'),
     i AS (
       SELECT acct_name, month_end_date, loaded_at, usage_payload,
              unnest(json_extract(usage_payload, '$.items[*]')) AS e
       FROM g),
     items AS (
       SELECT acct_name, month_end_date, loaded_at, usage_payload,
              e->>'resourceId' AS resource_id, e->>'compartmentName' AS compartment_name,
              e->>'compartmentPath' AS compartment_path, e->>'region' AS region,
              e->>'skuName' AS sku, e->>'unit' AS unit,
              (TRY_CAST(e->>'timeUsageStarted' AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS started,
              (TRY_CAST(e->>'timeUsageEnded' AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ended,
              TRY_CAST(e->>'computedQuantity' AS DECIMAL(28, 10)) AS quantity,
              e->'tags' AS tags
       FROM i),
     normalised AS (
       SELECT *,
              CASE WHEN upper(unit) = 'OCPU HOURS' THEN round(quantity, 0)::BIGINT END AS ocpu_hours,
              CASE WHEN upper(unit) = 'GIGABYTE PER MONTH' THEN round(quantity * 0.001, 2)
                   WHEN upper(unit) = 'TB' THEN round(quantity, 2) END::DECIMAL(28, 2) AS tb
       FROM items)
SELECT acct_name, month_end_date, resource_id, region, sku, unit, quantity
FROM items
WHERE region = 'eu-central-1x'
  AND EXISTS (SELECT 1 FROM (SELECT unnest(json_extract(tags, '$[*]')) AS t)
              WHERE t->>'namespace' = 'ops' AND t->>'key' = 'costcenter' AND t->>'value' = 'cc3')
