-- First ten customer versions in (customer_id, effective_from) order with keys and intervals.
WITH c AS (
  SELECT DISTINCT
         CASE WHEN customer_id BETWEEN -2147483648 AND 2147483647 THEN CAST(customer_id AS INTEGER) END AS customer_id,
         CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(created_at AS TIMESTAMP) END AS ts
  FROM customer_records),
v AS (SELECT customer_id, ts FROM c WHERE customer_id IS NOT NULL AND ts IS NOT NULL),
d AS (
  SELECT customer_id,
         CAST(row_number() OVER (ORDER BY customer_id, ts) AS BIGINT) AS sk_customer,
         ts AS effective_from,
         lead(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS effective_to
  FROM v)
SELECT customer_id, sk_customer, effective_from, effective_to, effective_to IS NULL AS is_current
FROM d ORDER BY customer_id, effective_from LIMIT 10
