-- One row per broken value rule per distinct raw record, each judged only when its field is present.
SELECT 'customers' AS entity, customer_id AS record_id, customer_uuid AS record_uuid, created_at, 'email_no_at' AS rule
FROM (SELECT DISTINCT * FROM customer_records)
WHERE coalesce(trim(email), '') <> '' AND NOT contains(email, '@')
UNION ALL
SELECT 'products', product_id, product_uuid, created_at, 'price_not_positive'
FROM (SELECT DISTINCT * FROM product_records) WHERE price <= 0
UNION ALL
SELECT 'products', product_id, product_uuid, created_at, 'inventory_negative'
FROM (SELECT DISTINCT * FROM product_records) WHERE inventory_level < 0
UNION ALL
SELECT 'orders', order_id, order_uuid, created_at, 'total_not_positive'
FROM (SELECT DISTINCT * FROM order_records) WHERE total_amount <= 0
UNION ALL
SELECT 'orders', order_id, order_uuid, created_at, 'no_items'
FROM (SELECT DISTINCT * FROM order_records) WHERE order_items IS NULL OR len(order_items) = 0
UNION ALL
SELECT 'payments', payment_id, payment_uuid, created_at, 'amount_not_positive'
FROM (SELECT DISTINCT * FROM payment_records) WHERE order_amount <= 0
