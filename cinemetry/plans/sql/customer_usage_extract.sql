SELECT collection_ts AS collection_time, fk_region_key AS region, tenant_id, tenant_uid, pdb_name,
       pdb_service_type AS service, lifecycle_state, pdb_cpu_count_used AS max_available_cpu_count,
       pdb_current_db_cpu AS used_cpu_count, pdb_rsrc_cpu_count AS base_cpu_count,
       pdb_current_db_cpu_utilization AS cpu_used_percent, pdb_max_size_bytes AS max_size_bytes,
       base_storage_tb AS storage_allocated_terabytes,
       pdb_current_db_storage_utilization AS storage_used_percentage,
       pdb_current_size_bytes / 1e9 AS storage_used_gigabytes, autoscalable AS is_autoscalable,
       autoscalable_storage, autoscaled_cpu_count, autoscaled_cpu_updated, free_tier AS is_free_tier,
       disabled AS is_database_disabled, pdb_last_activity AS last_activity, created AS date_created,
       deleted AS date_deleted, closed AS date_closed
FROM database_metrics
WHERE internal = 'F' AND collection_ts >= TIMESTAMP '2022-10-01' AND collection_ts < TIMESTAMP '2022-11-01'
