SELECT row_id AS raw_booking_id, min(row_id) OVER copies AS first_row_id,
       count(*) OVER copies AS group_size
FROM stripped_rows
WHERE entity_name = 'bookings'
WINDOW copies AS (PARTITION BY [coalesce(cell, '') FOR cell IN sent])
QUALIFY group_size > 1
