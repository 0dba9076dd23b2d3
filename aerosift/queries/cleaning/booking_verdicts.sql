WITH screened AS (
    SELECT *,
           CASE WHEN is_blank OR is_copy THEN 'excluded_booking_record'
                WHEN booking_id IS NULL OR booked_on IS NULL THEN 'invalid_booking_record'
           END AS flaw,
           coalesce(booking_id IN (SELECT booking_id FROM payment_rows), false) AS is_paid
    FROM booking_rows
)
SELECT *,
       count(*) OVER (PARTITION BY booking_id, flaw) AS version_count,
       row_number() OVER (
           PARTITION BY booking_id, flaw
           ORDER BY booked_on DESC,
                    upper(coalesce(status, '')) = 'CANCELLED' DESC,
                    (is_paid AND upper(coalesce(status, '')) = 'CONFIRMED') DESC,
                    row_id DESC) AS place,
       coalesce(flaw, CASE WHEN place > 1 THEN 'booking_id_conflict' END) AS category
FROM screened
