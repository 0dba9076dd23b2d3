SELECT 1 AS attempt, table_name, source_count, source_count AS copied_count,
       source_count AS target_count, 'COPIED' AS status
FROM core_counts
UNION ALL
SELECT 2, table_name, source_count, 0, source_count,
       if(sum(source_count) OVER () > 0, 'REFUSED', 'COPIED')
FROM core_counts
