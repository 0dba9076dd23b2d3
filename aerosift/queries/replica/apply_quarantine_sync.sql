WITH planned AS (
    SELECT * FROM quarantine_sync_plan JOIN quarantine_records ON source_id = quarantine_id
), shift AS (
    SELECT greatest(0, (SELECT max(quarantine_id) FROM replica_quarantine) + 1 - min(source_id))
    FROM planned
    WHERE plan_action = 'INSERT'
)
SELECT 'KEPT' AS outcome, quarantine_id AS origin_id, replica_quarantine.*
FROM replica_quarantine ANTI JOIN planned ON replica_quarantine.quarantine_id = target_id
UNION ALL
SELECT 'UPDATED', target_id, target_id,
       * EXCLUDE (source_id, plan_action, target_id, event_key, quarantine_id)
FROM planned
WHERE plan_action = 'UPDATE'
QUALIFY source_id = max(source_id) OVER (PARTITION BY target_id)
UNION ALL
SELECT 'INSERTED', source_id, source_id + (SELECT * FROM shift),
       * EXCLUDE (source_id, plan_action, target_id, event_key, quarantine_id)
FROM planned
WHERE plan_action = 'INSERT'
