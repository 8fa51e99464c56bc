-- Average spend per order and the repaired total spent.
WITH c AS (SELECT DISTINCT * FROM customer_records),
d AS (
  SELECT customer_id, customer_uuid, created_at,
         CASE WHEN total_orders BETWEEN -2147483648 AND 2147483647 THEN CAST(total_orders AS INTEGER) END AS orders,
         TRY_CAST(CAST(total_spent AS VARCHAR) AS DECIMAL(12,2)) AS spent
  FROM c)
SELECT customer_id, customer_uuid, created_at, orders AS total_orders,
       -- exact half-up cents: DuckDB would divide decimals as doubles
       CASE WHEN orders > 0 AND spent >= 0
            THEN CAST((2 * CAST(spent * 100 AS BIGINT) + orders) // (2 * orders) AS DECIMAL(18,0)) * 0.01 END::DECIMAL(12,2) AS avg_spent_per_order,
       CASE WHEN spent >= 0 THEN spent END AS total_spent_clean
FROM d
