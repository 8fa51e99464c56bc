-- Each fact order's total against what its successful fact payments collected.
{payment_fact},
o2 AS (SELECT DISTINCT * FROM order_records),
ot AS (
  SELECT TRY_CAST(order_id AS INTEGER) AS oid, TRY_CAST(customer_id AS INTEGER) AS customer_id,
         CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(created_at AS TIMESTAMP) END AS created_at,
         CASE WHEN regexp_matches(updated_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(updated_at AS TIMESTAMP) END AS uts,
         source_file, order_uuid, lower(trim(order_status)) AS st, lower(trim(payment_status)) AS pst,
         lower(trim(shipping_method)) AS sm,
         CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(order_date AS DATE) END AS od,
         CASE WHEN regexp_matches(fulfillment_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(fulfillment_date AS DATE) END AS fd,
         CASE WHEN regexp_matches(delivery_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(delivery_date AS DATE) END AS dd,
         TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) AS total0
  FROM o2),
ol AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY oid
      ORDER BY created_at DESC NULLS LAST, order_uuid DESC NULLS LAST, st DESC NULLS LAST,
               CASE WHEN total0 >= 0 THEN total0 END DESC NULLS LAST, customer_id DESC NULLS LAST, od DESC NULLS LAST,
               uts DESC NULLS LAST, source_file DESC NULLS LAST, pst DESC NULLS LAST, sm DESC NULLS LAST,
               fd DESC NULLS LAST, dd DESC NULLS LAST) AS rn
    FROM ot)
  WHERE rn = 1),
ofa AS (
  SELECT ol.oid, CASE WHEN ol.total0 >= 0 THEN ol.total0 END AS total_amount
  FROM ol JOIN v ON ol.customer_id = v.cid AND ol.created_at >= v.vfrom AND (v.vto IS NULL OR ol.created_at < v.vto)),
paid AS (
  SELECT order_id, sum(order_amount) AS p, sum(chargeback_amount) AS c, count(*) AS n
  FROM fact WHERE is_successful_payment GROUP BY order_id)
SELECT ofa.oid AS order_id, ofa.total_amount,
       coalesce(paid.p, 0)::DECIMAL(20,2) AS paid_amount,
       coalesce(paid.c, 0)::DECIMAL(20,2) AS charged_back,
       coalesce(paid.n, 0) AS success_count,
       CASE WHEN ofa.total_amount IS NULL THEN 'unknown'
            WHEN coalesce(paid.n, 0) = 0 THEN 'unpaid'
            WHEN coalesce(paid.p, 0) > ofa.total_amount THEN 'overpaid'
            WHEN coalesce(paid.p, 0) < ofa.total_amount THEN 'underpaid'
            ELSE 'matched' END AS status
FROM ofa LEFT JOIN paid ON ofa.oid = paid.order_id
