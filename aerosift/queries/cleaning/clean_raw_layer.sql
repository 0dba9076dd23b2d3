SELECT entity_name, raw_count, clean_count, quarantined_count,
       count(rule_identifier) AS audit_count,
       count(*) FILTER (rule_identifier <> 'BOOKING_CONFLICT_SELECTION') AS correction_count
FROM reconcile_layers LEFT JOIN audit_corrections USING (entity_name)
WHERE run_id IS NULL
GROUP BY ALL
