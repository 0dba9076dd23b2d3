SELECT quarantine_id AS source_id, if(target_id IS NULL, 'INSERT', 'UPDATE') AS plan_action,
       target_id, sha256(event) AS event_key
FROM source_events
LEFT JOIN (SELECT event, max(quarantine_id) AS target_id FROM replica_events GROUP BY ALL)
    USING (event)
