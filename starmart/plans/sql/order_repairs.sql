-- Negative totals to NULL, negative charges to 0, rates outside 0..1 to NULL.
WITH o AS (SELECT DISTINCT * FROM order_records),
d AS (
  SELECT order_id, order_uuid, created_at,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) AS total_amount,
         CAST(CAST(subtotal AS VARCHAR) AS DECIMAL(10,2)) AS subtotal,
         CAST(CAST(shipping_cost AS VARCHAR) AS DECIMAL(10,2)) AS shipping_cost,
         CAST(CAST(discount_amount AS VARCHAR) AS DECIMAL(10,2)) AS discount_amount,
         CAST(CAST(tax_amount AS VARCHAR) AS DECIMAL(10,2)) AS tax_amount,
         CAST(CAST(discount_percentage AS VARCHAR) AS DECIMAL(10,2)) AS discount_percentage,
         CAST(CAST(tax_rate AS VARCHAR) AS DECIMAL(10,2)) AS tax_rate
  FROM o)
SELECT order_id, order_uuid, created_at,
       CASE WHEN total_amount >= 0 THEN total_amount END AS total_amount,
       CASE WHEN subtotal >= 0 THEN subtotal END AS subtotal,
       CASE WHEN shipping_cost < 0 THEN 0 ELSE shipping_cost END::DECIMAL(10,2) AS shipping_cost,
       CASE WHEN discount_amount < 0 THEN 0 ELSE discount_amount END::DECIMAL(10,2) AS discount_amount,
       CASE WHEN tax_amount < 0 THEN 0 ELSE tax_amount END::DECIMAL(10,2) AS tax_amount,
       CASE WHEN discount_percentage BETWEEN 0 AND 1 THEN discount_percentage END AS discount_percentage,
       CASE WHEN tax_rate BETWEEN 0 AND 1 THEN tax_rate END AS tax_rate
FROM d
