-- Records at or before the greatest load time of earlier runs, per entity and run.
WITH files AS (SELECT DISTINCT file_path, run_number FROM landing_log),
recs AS (
  SELECT 'customers' AS entity, source_file, created_at FROM (SELECT DISTINCT * FROM customer_records)
  UNION ALL SELECT 'products', source_file, created_at FROM (SELECT DISTINCT * FROM product_records)
  UNION ALL SELECT 'orders', source_file, created_at FROM (SELECT DISTINCT * FROM order_records)
  UNION ALL SELECT 'payments', source_file, created_at FROM (SELECT DISTINCT * FROM payment_records)),
r AS (
  SELECT entity, run_number,
         CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(created_at AS TIMESTAMP) END AS ts
  FROM recs JOIN files ON recs.source_file = files.file_path),
runs AS (SELECT entity, run_number, max(ts) AS m FROM r GROUP BY entity, run_number),
marks AS (
  SELECT entity, run_number,
         max(m) OVER (PARTITION BY entity ORDER BY run_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM runs)
SELECT r.entity, r.run_number, marks.watermark,
       count(*) FILTER (WHERE r.ts <= marks.watermark) AS late_rows,
       count(*) FILTER (WHERE r.ts IS NULL) AS null_time_rows
FROM r JOIN marks USING (entity, run_number)
GROUP BY r.entity, r.run_number, marks.watermark
