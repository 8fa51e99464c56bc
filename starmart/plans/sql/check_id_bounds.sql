-- Ids outside 1..999,999,999 and amounts below 0.01, per distinct raw record; NULL is not judged.
WITH c AS (SELECT DISTINCT * FROM customer_records),
p AS (SELECT DISTINCT * FROM product_records),
o AS (SELECT DISTINCT * FROM order_records),
y AS (SELECT DISTINCT * FROM payment_records)
SELECT 'customers' AS entity, customer_id AS record_id, customer_uuid AS record_uuid, created_at, 'customer_id_out_of_bounds' AS rule
FROM c WHERE customer_id NOT BETWEEN 1 AND 999999999
UNION ALL SELECT 'products', product_id, product_uuid, created_at, 'product_id_out_of_bounds' FROM p WHERE product_id NOT BETWEEN 1 AND 999999999
UNION ALL SELECT 'products', product_id, product_uuid, created_at, 'price_out_of_bounds' FROM p WHERE price < 0.01
UNION ALL SELECT 'products', product_id, product_uuid, created_at, 'cost_price_out_of_bounds' FROM p WHERE cost_price < 0.01
UNION ALL SELECT 'orders', order_id, order_uuid, created_at, 'order_id_out_of_bounds' FROM o WHERE order_id NOT BETWEEN 1 AND 999999999
UNION ALL SELECT 'orders', order_id, order_uuid, created_at, 'customer_id_out_of_bounds' FROM o WHERE customer_id NOT BETWEEN 1 AND 999999999
UNION ALL SELECT 'orders', order_id, order_uuid, created_at, 'total_amount_out_of_bounds' FROM o WHERE total_amount < 0.01
UNION ALL SELECT 'orders', order_id, order_uuid, created_at, 'subtotal_out_of_bounds' FROM o WHERE subtotal < 0.01
UNION ALL SELECT 'payments', payment_id, payment_uuid, created_at, 'payment_id_out_of_bounds' FROM y WHERE payment_id NOT BETWEEN 1 AND 999999999
UNION ALL SELECT 'payments', payment_id, payment_uuid, created_at, 'order_id_out_of_bounds' FROM y WHERE order_id NOT BETWEEN 1 AND 999999999
UNION ALL SELECT 'payments', payment_id, payment_uuid, created_at, 'customer_id_out_of_bounds' FROM y WHERE customer_id NOT BETWEEN 1 AND 999999999
UNION ALL SELECT 'payments', payment_id, payment_uuid, created_at, 'order_amount_out_of_bounds' FROM y WHERE order_amount < 0.01
