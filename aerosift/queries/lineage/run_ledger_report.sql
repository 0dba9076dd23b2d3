SELECT run_id, status,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       (SELECT count(*) FROM raw_lines line WHERE line.run_id = run.run_id) AS raw_rows,
       run_id IS NOT DISTINCT FROM (
           SELECT run_id FROM etl_runs WHERE status = 'succeeded'
           ORDER BY started_at DESC, run_id DESC LIMIT 1) AS is_latest_success,
       (SELECT earlier.run_id FROM etl_runs earlier
        WHERE earlier.status = 'succeeded' AND earlier.file_hash = run.file_hash
          AND (earlier.started_at, earlier.run_id) < (run.started_at, run.run_id)
        ORDER BY earlier.started_at DESC, earlier.run_id DESC LIMIT 1) AS repeats_run_id
FROM etl_runs run
