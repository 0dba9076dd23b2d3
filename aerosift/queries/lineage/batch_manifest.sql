WITH batches AS (
    SELECT run_id, table_name, batch_id,
           min(source_row_num) AS source_row_start,
           max(source_row_num) AS source_row_end,
           count(*) AS row_count,
           source_row_end - source_row_start + 1 - count(DISTINCT source_row_num) AS missing_rows,
           if(missing_rows = 0, 'succeeded', 'completed_with_errors') AS status,
           min(ingestion_timestamp) AS started_at
    FROM raw_lines
    GROUP BY run_id, table_name, batch_id
)
SELECT run_id, table_name, batch_id,
       row_number() OVER (
           PARTITION BY run_id
           ORDER BY list_position(['raw_flights', 'raw_bookings', 'raw_passengers', 'raw_payments'],
                                  table_name),
                    source_row_start, batch_id) AS batch_number,
       * EXCLUDE (run_id, table_name, batch_id)
FROM batches
