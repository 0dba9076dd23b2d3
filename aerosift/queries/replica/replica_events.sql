SELECT *, to_json([run_id, batch_id, entity_name, source_row_num::VARCHAR, record_identifier,
                   issue_category, reason, severity, original_payload, trace_details])::VARCHAR
              AS event
FROM replica_quarantine
