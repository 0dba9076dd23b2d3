SELECT quarantine_id, entity_name, run_id,
       concat_ws(', ',
                 if(trim(batch_id, ' ') <> '', NULL, 'batch_id'),
                 if(trim(entity_name, ' ') <> '', NULL, 'entity_name'),
                 if(trim(issue_category, ' ') <> '', NULL, 'issue_category'),
                 if(original_payload IS NOT NULL, NULL, 'original_payload'),
                 if(trim(reason, ' ') <> '', NULL, 'reason'),
                 if(trim(run_id, ' ') <> '', NULL, 'run_id')) AS missing_fields
FROM quarantine_records
WHERE missing_fields <> ''
