SELECT booked_on - (isodow(booked_on) - 1)::INTEGER AS week_start, count(*) AS row_count,
       count(*) - count(booking_id) AS missing_ids,
       count(*) FILTER (upper(coalesce(status, '')) NOT IN ('CONFIRMED', 'CANCELLED', 'PENDING'))
           AS unexpected_statuses,
       count(*) FILTER (booked_on < sent.ingestion_timestamp::DATE - 60) AS late_rows,
       count(*) FILTER (booked_on > sent.ingestion_timestamp::DATE) AS future_rows
FROM booking_rows
GROUP BY week_start
