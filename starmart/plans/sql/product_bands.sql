-- Price and weight bands; the first matching threshold wins and NULL takes the last band.
WITH p AS (SELECT DISTINCT * FROM product_records),
d AS (
  SELECT product_id, product_uuid, created_at,
         CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price,
         CAST(CAST(weight AS VARCHAR) AS DECIMAL(8,3)) AS weight
  FROM p)
SELECT product_id, product_uuid, created_at,
       CASE WHEN price < 25 THEN 'budget' WHEN price < 100 THEN 'mid-range' WHEN price < 500 THEN 'premium' ELSE 'luxury' END AS price_category,
       CASE WHEN weight < 1 THEN 'light' WHEN weight < 5 THEN 'medium' WHEN weight < 15 THEN 'heavy' ELSE 'very_heavy' END AS weight_category
FROM d
