WITH r AS (
       SELECT tenant_id, pdb_name, collection_ts, upper(lifecycle_state) AS lifecycle_state, upper(pdb_service_type) AS service,
              pdb_rsrc_cpu_count AS base_cpu_count, base_storage_tb AS storage_allocated_terabytes
       FROM database_metrics
       QUALIFY row_number() OVER (PARTITION BY tenant_id, pdb_name, collection_ts
                                  ORDER BY upper(lifecycle_state) DESC NULLS LAST, upper(pdb_service_type) DESC NULLS LAST,
                                           pdb_rsrc_cpu_count DESC NULLS LAST, base_storage_tb DESC NULLS LAST) = 1),
     n AS (
       SELECT *, row_number() OVER db AS nth,
              row_number() OVER (PARTITION BY tenant_id, pdb_name, lifecycle_state, service, base_cpu_count,
                                              storage_allocated_terabytes ORDER BY collection_ts) AS nth_same
       FROM r WINDOW db AS (PARTITION BY tenant_id, pdb_name ORDER BY collection_ts)),
     p AS (
       SELECT tenant_id, pdb_name, min(collection_ts) AS valid_from, lifecycle_state, service, base_cpu_count,
              storage_allocated_terabytes, count(*) AS readings
       FROM n GROUP BY tenant_id, pdb_name, lifecycle_state, service, base_cpu_count, storage_allocated_terabytes, nth - nth_same)
SELECT tenant_id, pdb_name, valid_from, lead(valid_from) OVER (PARTITION BY tenant_id, pdb_name ORDER BY valid_from) AS valid_to,
       lifecycle_state, service, base_cpu_count, storage_allocated_terabytes, readings
FROM p
