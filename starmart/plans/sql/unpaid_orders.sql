-- Orders (latest record) with no payment of status success.
WITH o AS (SELECT DISTINCT * FROM order_records),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(created_at AS TIMESTAMP) END DESC NULLS LAST,
             order_uuid DESC NULLS LAST, lower(trim(order_status)) DESC NULLS LAST,
             TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) DESC NULLS LAST) AS rn
  FROM o),
paid AS (SELECT DISTINCT order_id FROM payment_records WHERE lower(trim(payment_status)) = 'success' AND order_id IS NOT NULL)
SELECT order_id, lower(trim(order_status)) AS order_status,
       TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) AS total_amount
FROM ranked WHERE rn = 1 AND order_id NOT IN (SELECT order_id FROM paid)
