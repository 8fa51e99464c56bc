-- Latest order and payment records that bind to no customer version, with the reason.
WITH o AS (SELECT DISTINCT * FROM order_records),
ot AS (
  SELECT TRY_CAST(order_id AS INTEGER) AS fact_id, TRY_CAST(customer_id AS INTEGER) AS customer_id,
         CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(created_at AS TIMESTAMP) END AS created_at,
         CASE WHEN regexp_matches(updated_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(updated_at AS TIMESTAMP) END AS uts,
         source_file, order_uuid, lower(trim(order_status)) AS st, lower(trim(payment_status)) AS pst,
         lower(trim(shipping_method)) AS sm,
         CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(order_date AS DATE) END AS od,
         CASE WHEN regexp_matches(fulfillment_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(fulfillment_date AS DATE) END AS fd,
         CASE WHEN regexp_matches(delivery_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(delivery_date AS DATE) END AS dd,
         TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) AS total0
  FROM o),
ol AS (
  SELECT fact_id, customer_id, created_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY fact_id
      ORDER BY created_at DESC NULLS LAST, order_uuid DESC NULLS LAST, st DESC NULLS LAST,
               CASE WHEN total0 >= 0 THEN total0 END DESC NULLS LAST, customer_id DESC NULLS LAST, od DESC NULLS LAST,
               uts DESC NULLS LAST, source_file DESC NULLS LAST, pst DESC NULLS LAST, sm DESC NULLS LAST,
               fd DESC NULLS LAST, dd DESC NULLS LAST) AS rn
    FROM ot)
  WHERE rn = 1),
pl AS (
  SELECT fact_id, customer_id, created_at FROM (
    SELECT TRY_CAST(payment_id AS INTEGER) AS fact_id, TRY_CAST(customer_id AS INTEGER) AS customer_id,
           CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(created_at AS TIMESTAMP) END AS created_at,
           row_number() OVER (
             PARTITION BY TRY_CAST(payment_id AS INTEGER)
             ORDER BY CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(created_at AS TIMESTAMP) END DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM payment_records))
  WHERE rn = 1),
firsts AS (
  SELECT TRY_CAST(customer_id AS INTEGER) AS cid,
         min(CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(created_at AS TIMESTAMP) END) AS first_from
  FROM customer_records GROUP BY 1),
facts AS (
  SELECT 'orders' AS fact, * FROM ol
  UNION ALL SELECT 'payments', * FROM pl),
classified AS (
  SELECT f.fact, f.fact_id, f.customer_id, f.created_at,
         CASE WHEN f.customer_id IS NULL OR f.created_at IS NULL THEN 'null_key'
              WHEN firsts.first_from IS NULL THEN 'unknown_customer'
              WHEN f.created_at < firsts.first_from THEN 'before_first_version' END AS reason
  FROM facts f LEFT JOIN firsts ON f.customer_id = firsts.cid)
SELECT fact, fact_id, customer_id, created_at, reason FROM classified WHERE reason IS NOT NULL
