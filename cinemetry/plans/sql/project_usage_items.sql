WITH g AS (
       SELECT acct_name, month_end_date, loaded_at, usage_payload
       FROM usage_snapshots
       WHERE usage_payload IS NOT NULL AND json_valid(usage_payload)
         AND json_type(usage_payload) = 'OBJECT' AND json_type(usage_payload, '$.items') = 'ARRAY')
SELECT acct_name, month_end_date, loaded_at,
       list_transform(json_extract(usage_payload, '$.items[*]'), lambda e: {
         'tenantName': e->>'tenantName', 'compartmentName': e->>'compartmentName', 'region': e->>'region',
         'service': e->>'service', 'skuName': e->>'skuName', 'unit': e->>'unit',
         'timeUsageStarted': TRY_CAST(e->>'timeUsageStarted' AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
         'timeUsageEnded': TRY_CAST(e->>'timeUsageEnded' AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
         'computedQuantity': TRY_CAST(e->>'computedQuantity' AS DECIMAL(28, 10))}) AS items
FROM g
