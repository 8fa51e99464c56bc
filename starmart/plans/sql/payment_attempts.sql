-- Earlier attempts of the same order and whether an attempt is a retry.
WITH p AS (SELECT DISTINCT * FROM payment_records)
SELECT payment_id, order_id,
       CASE WHEN order_id IS NOT NULL THEN CAST(rank() OVER (PARTITION BY order_id ORDER BY payment_id) - 1 AS INTEGER) END AS prior_attempts,
       CASE WHEN order_id IS NOT NULL THEN rank() OVER (PARTITION BY order_id ORDER BY payment_id) > 1 END AS is_retry
FROM p
