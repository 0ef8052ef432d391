SELECT acct_name, month_end_date, loaded_at,
       CASE WHEN json_valid(usage_payload) AND json_type(usage_payload, '$.groupBy') IN ('ARRAY', 'OBJECT')
            THEN json(usage_payload->'groupBy')::VARCHAR END AS group_by
FROM usage_snapshots
WHERE usage_payload IS NULL OR contains(usage_payload, 'group')
