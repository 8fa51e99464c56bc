-- Total and current versions of both dimensions and the current share.
WITH c AS (
  SELECT DISTINCT customer_id AS id,
         CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(created_at AS TIMESTAMP) END AS ts
  FROM customer_records WHERE customer_id BETWEEN -2147483648 AND 2147483647),
p AS (
  SELECT DISTINCT product_id AS id,
         CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(created_at AS TIMESTAMP) END AS ts
  FROM product_records WHERE product_id BETWEEN -2147483648 AND 2147483647),
s AS (
  SELECT 'customers' AS dimension, count(*) AS total_rows, count(DISTINCT id) AS current_rows FROM c WHERE ts IS NOT NULL
  UNION ALL
  SELECT 'products', count(*), count(DISTINCT id) FROM p WHERE ts IS NOT NULL)
SELECT dimension, total_rows, current_rows,
       CASE WHEN total_rows > 0 THEN round(CAST(current_rows AS DECIMAL(20,4)) * 100 / total_rows, 2) END::DECIMAL(5,2) AS current_pct
FROM s
