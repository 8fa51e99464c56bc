-- Rows, distinct ids (NULL one value), distinct whole rows and distinct (id, load time) per raw table.
SELECT 'customer_records' AS table_name, count(*) AS row_count,
       count(DISTINCT struct_pack(k := customer_id)) AS distinct_ids,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_records)) AS distinct_rows,
       count(DISTINCT struct_pack(k := customer_id, t := created_at)) AS distinct_id_times
FROM customer_records
UNION ALL
SELECT 'product_records', count(*), count(DISTINCT struct_pack(k := product_id)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM product_records)),
       count(DISTINCT struct_pack(k := product_id, t := created_at))
FROM product_records
UNION ALL
SELECT 'order_records', count(*), count(DISTINCT struct_pack(k := order_id)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_records)),
       count(DISTINCT struct_pack(k := order_id, t := created_at))
FROM order_records
UNION ALL
SELECT 'payment_records', count(*), count(DISTINCT struct_pack(k := payment_id)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_records)),
       count(DISTINCT struct_pack(k := payment_id, t := created_at))
FROM payment_records
