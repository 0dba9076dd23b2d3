WITH keyed AS (
    SELECT *,
           coalesce(payment_id, sha256(
               booking_id || '|' || coalesce(sent.amount, 'None') || '|'
               || coalesce(sent.payment_method, 'None') || '|' || sent.batch_id)) AS payment_key
    FROM payment_rows
)
SELECT *,
       (SELECT payment_method FROM payment_rows WHERE payment_method IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, payment_method LIMIT 1) AS usual_method,
       CASE WHEN booking_id IS NULL THEN 'unlinked_payment'
            WHEN row_id > min(row_id) OVER (PARTITION BY payment_key, booking_id IS NULL)
                THEN 'duplicate_payment_id' END AS category
FROM keyed
