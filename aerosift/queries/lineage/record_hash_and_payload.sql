WITH spelled AS (
    SELECT *, '"' || column_name || '": ' || CASE
               WHEN cell IS NULL THEN 'null'
               WHEN NOT regexp_matches(cell, '[\x00-\x1f]') THEN to_json(cell)::VARCHAR
               ELSE '"' || array_to_string(
                   [if(c < ' ', lower(to_json(c)::VARCHAR), to_json(c)::VARCHAR)[2:-2]
                    FOR c IN string_split(cell, '')], '') || '"' END AS member
    FROM raw_cells
)
SELECT entity_name, row_id,
       sha256('{' || string_agg(member, ', ' ORDER BY column_name) || '}') AS record_hash,
       '{' || string_agg(member, ', ' ORDER BY position) || '}' AS raw_payload
FROM spelled
GROUP BY ALL
