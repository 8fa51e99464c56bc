-- Orders with more than three failed attempts.
WITH p AS (SELECT DISTINCT * FROM payment_records WHERE order_id IS NOT NULL)
SELECT order_id,
       count(DISTINCT CASE WHEN lower(trim(payment_status)) = 'failed' THEN payment_id END) AS failed_count,
       count(DISTINCT payment_id) AS attempts
FROM p GROUP BY order_id
HAVING count(DISTINCT CASE WHEN lower(trim(payment_status)) = 'failed' THEN payment_id END) > 3
