-- Line revenue per category text as written on the lines of each order's latest record,
-- for lines bound to the product version valid at the order's load time.
{order_fact},
pv AS (
  SELECT DISTINCT TRY_CAST(product_id AS INTEGER) AS pid,
         CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(created_at AS TIMESTAMP) END AS vfrom
  FROM product_records),
pvv AS (
  SELECT pid, vfrom, lead(vfrom) OVER (PARTITION BY pid ORDER BY vfrom) AS vto
  FROM pv WHERE pid IS NOT NULL AND vfrom IS NOT NULL),
lines AS (SELECT created_at, UNNEST(order_items) AS it FROM latest WHERE order_items IS NOT NULL),
typed AS (
  SELECT created_at, TRY_CAST(it.product_id AS INTEGER) AS pid, it.category AS category,
         TRY_CAST(CAST(it.line_total AS VARCHAR) AS DECIMAL(10,2)) AS line_total
  FROM lines)
SELECT category, sum(line_total)::DECIMAL(20,2) AS revenue, count(*) AS lines
FROM typed JOIN pvv
  ON typed.pid = pvv.pid AND typed.created_at >= pvv.vfrom AND (pvv.vto IS NULL OR typed.created_at < pvv.vto)
GROUP BY category
