-- Orders with more than one successful attempt, counted per payment id.
WITH p AS (SELECT DISTINCT * FROM payment_records WHERE order_id IS NOT NULL)
SELECT order_id,
       count(DISTINCT CASE WHEN lower(trim(payment_status)) = 'success' THEN payment_id END) AS success_count,
       count(DISTINCT payment_id) AS attempts
FROM p GROUP BY order_id
HAVING count(DISTINCT CASE WHEN lower(trim(payment_status)) = 'success' THEN payment_id END) > 1
