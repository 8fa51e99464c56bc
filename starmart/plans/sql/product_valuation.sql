-- Expected SKU, stock value and cost price of each product record.
WITH p AS (SELECT DISTINCT * FROM product_records),
d AS (
  SELECT product_id, product_uuid, created_at, sku,
         upper(substr(lower(trim(category)), 1, 3)) || printf('%08d', product_id) AS expected_sku,
         CAST(CAST(price AS VARCHAR) AS DECIMAL(12,2)) AS price, inventory_level,
         CAST(CAST(margin AS VARCHAR) AS DECIMAL(18,6)) AS margin
  FROM p)
SELECT product_id, product_uuid, created_at, expected_sku,
       coalesce(expected_sku = sku, false) AS sku_matches,
       round(price * inventory_level, 2)::DECIMAL(20,2) AS expected_total_value,
       round(price * (1 - margin), 2)::DECIMAL(12,2) AS expected_cost_price
FROM d
