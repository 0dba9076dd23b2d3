WITH paid AS (
    SELECT count(*) AS payments, sum(amount) AS total,
           booking_id NOT IN (SELECT booking_id FROM clean_bookings) AS is_orphan
    FROM clean_payments
    GROUP BY booking_id
), figures AS (
    SELECT (SELECT sum(row_count - key_count)::BIGINT FROM rebuild_gold_layer) AS bad_keys,
           (SELECT count(*) FROM fact_bookings WHERE route IS NULL) AS unmatched_flight_facts,
           count(*) FILTER (payments > 1) AS clean_multi_groups,
           count(*) FILTER (payments > 1 AND is_orphan) AS orphan_multi_groups,
           (SELECT count(*) FROM booking_payment_summary WHERE payment_count > 1)
               AS gold_multi_groups,
           coalesce(sum(total), 0)::DECIMAL(24, 2) AS clean_total,
           coalesce(sum(total) FILTER (is_orphan), 0)::DECIMAL(24, 2) AS orphan_total,
           (SELECT coalesce(sum(total_payment_amount), 0)::DECIMAL(24, 2)
            FROM booking_payment_summary) AS gold_total
    FROM paid
)
SELECT *,
       bad_keys = 0 AND clean_multi_groups = gold_multi_groups AND clean_total = gold_total
           AS strict_passed,
       bad_keys = 0 AND clean_multi_groups = gold_multi_groups + orphan_multi_groups
           AND clean_total = gold_total + orphan_total AS passed
FROM figures
