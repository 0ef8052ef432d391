WITH g AS (
       SELECT acct_name, month_end_date, loaded_at, usage_payload,
              date_trunc('month', month_end_date - INTERVAL 1 DAY)::DATE AS usage_month
       FROM usage_snapshots
       WHERE usage_payload IS NOT NULL AND json_valid(usage_payload)
         AND json_type(usage_payload) = 'OBJECT' AND json_type(usage_payload, '$.items') = 'ARRAY'),
     runs AS (
       SELECT loaded_at::DATE AS run_date, *, json_array_length(usage_payload, '$.items') AS n,
              strftime(month_end_date, '%Y-%m-%d') || strftime(loaded_at, ' %Y-%m-%d %H:%M:%S.%f') AS version
       FROM g
       QUALIFY row_number() OVER (
         PARTITION BY acct_name, usage_month, loaded_at::DATE
         ORDER BY month_end_date DESC, loaded_at DESC, usage_payload DESC) = 1),
     changed AS (
       SELECT * FROM runs
       QUALIFY version > coalesce(max(version) OVER (
         PARTITION BY acct_name, usage_month ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), ''))
SELECT run_date, acct_name, usage_month, month_end_date,
       coalesce(lag(n) OVER (PARTITION BY acct_name, usage_month ORDER BY run_date), 0)::BIGINT AS items_removed,
       n::BIGINT AS items_added
FROM changed
