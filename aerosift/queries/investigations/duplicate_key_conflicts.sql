WITH columns_of_ids AS (
    SELECT entity_name, id.stripped AS business_id, other.column_name, count(*) AS row_count,
           count(DISTINCT id.run_id) AS run_count, min(row_id) AS first_row_id,
           max(row_id) AS last_row_id, count(DISTINCT other.cell) AS spellings
    FROM raw_cells id JOIN raw_cells other USING (entity_name, row_id)
    WHERE id.position = 1 AND id.stripped IS NOT NULL
    GROUP BY ALL
)
SELECT entity_name, business_id, row_count, run_count, first_row_id, last_row_id,
       string_agg(column_name, ', ' ORDER BY column_name) FILTER (spellings > 1)
           AS conflicting_columns
FROM columns_of_ids
WHERE row_count > 1
GROUP BY ALL
