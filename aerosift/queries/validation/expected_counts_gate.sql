SELECT table_name, run_id, etl_runs.status AS run_status,
       max(source_row_num) - 1 AS expected_count, count(*) AS actual_count,
       if(expected_count = actual_count, 'PASS', 'FAIL') AS status
FROM raw_lines LEFT JOIN etl_runs USING (run_id)
GROUP BY table_name, run_id, run_status
