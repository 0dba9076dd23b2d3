SELECT 'etl_runs' AS table_name, count(*) AS source_count FROM etl_runs
UNION ALL SELECT 'etl_batches', count(*) FROM batch_manifest
UNION ALL SELECT 'audit_log', count(*) FROM audit_log
UNION ALL SELECT 'quarantine_records', count(*) FROM quarantine_records
UNION ALL SELECT 'raw_' || entity_name, raw_count FROM reconcile_layers WHERE run_id IS NULL
UNION ALL SELECT 'clean_' || entity_name, clean_count FROM reconcile_layers WHERE run_id IS NULL
