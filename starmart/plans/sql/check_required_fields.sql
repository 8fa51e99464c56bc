-- One row per missing required field per distinct raw record; blank text is missing, 0 and false are not.
WITH c AS (SELECT DISTINCT * FROM customer_records),
p AS (SELECT DISTINCT * FROM product_records),
o AS (SELECT DISTINCT * FROM order_records),
y AS (SELECT DISTINCT * FROM payment_records)
SELECT 'customers' AS entity, customer_id AS record_id, customer_uuid AS record_uuid, created_at, r.rule
FROM c, (VALUES ('missing_customer_id'), ('missing_email'), ('missing_country'), ('missing_registration_date')) r(rule)
WHERE (r.rule = 'missing_customer_id' AND customer_id IS NULL)
   OR (r.rule = 'missing_email' AND coalesce(trim(email), '') = '')
   OR (r.rule = 'missing_country' AND coalesce(trim(country), '') = '')
   OR (r.rule = 'missing_registration_date' AND coalesce(trim(registration_date), '') = '')
UNION ALL
SELECT 'products', product_id, product_uuid, created_at, r.rule
FROM p, (VALUES ('missing_product_id'), ('missing_product_name'), ('missing_category'), ('missing_price'), ('missing_inventory_level')) r(rule)
WHERE (r.rule = 'missing_product_id' AND product_id IS NULL)
   OR (r.rule = 'missing_product_name' AND coalesce(trim(product_name), '') = '')
   OR (r.rule = 'missing_category' AND coalesce(trim(category), '') = '')
   OR (r.rule = 'missing_price' AND price IS NULL)
   OR (r.rule = 'missing_inventory_level' AND inventory_level IS NULL)
UNION ALL
SELECT 'orders', order_id, order_uuid, created_at, r.rule
FROM o, (VALUES ('missing_order_id'), ('missing_customer_id'), ('missing_order_date'), ('missing_total_amount')) r(rule)
WHERE (r.rule = 'missing_order_id' AND order_id IS NULL)
   OR (r.rule = 'missing_customer_id' AND customer_id IS NULL)
   OR (r.rule = 'missing_order_date' AND coalesce(trim(order_date), '') = '')
   OR (r.rule = 'missing_total_amount' AND total_amount IS NULL)
UNION ALL
SELECT 'payments', payment_id, payment_uuid, created_at, r.rule
FROM y, (VALUES ('missing_payment_id'), ('missing_order_id'), ('missing_payment_method'), ('missing_payment_status'), ('missing_order_amount')) r(rule)
WHERE (r.rule = 'missing_payment_id' AND payment_id IS NULL)
   OR (r.rule = 'missing_order_id' AND order_id IS NULL)
   OR (r.rule = 'missing_payment_method' AND coalesce(trim(payment_method), '') = '')
   OR (r.rule = 'missing_payment_status' AND coalesce(trim(payment_status), '') = '')
   OR (r.rule = 'missing_order_amount' AND order_amount IS NULL)
