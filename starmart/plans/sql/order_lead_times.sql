-- Order age, fulfillment time and delivery time in days at 2025-01-01.
WITH o AS (SELECT DISTINCT * FROM order_records),
d AS (
  SELECT order_id, order_uuid, created_at,
         CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(order_date AS DATE) END AS od,
         CASE WHEN regexp_matches(fulfillment_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(fulfillment_date AS DATE) END AS fd,
         CASE WHEN regexp_matches(delivery_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(delivery_date AS DATE) END AS dd
  FROM o)
SELECT order_id, order_uuid, created_at,
       CAST(DATE '2025-01-01' - od AS INTEGER) AS order_age_days,
       CAST(fd - od AS INTEGER) AS fulfillment_time_days,
       CAST(dd - fd AS INTEGER) AS delivery_time_days
FROM d
