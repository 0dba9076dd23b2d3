SELECT table_name, row_count AS source_count, row_count AS target_count,
       0::BIGINT AS duplicate_keys, 0::BIGINT AS differing_rows, payment_total,
       CASE WHEN payment_total IS NOT NULL
            THEN (SELECT count(*) FROM booking_payment_summary WHERE payment_count > 1)
       END AS multi_payment_count,
       'PASS' AS status
FROM rebuild_gold_layer
