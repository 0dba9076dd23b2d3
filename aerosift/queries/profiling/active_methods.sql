SELECT regexp_replace(payment_method, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS method
FROM payment_method_reference
WHERE active
