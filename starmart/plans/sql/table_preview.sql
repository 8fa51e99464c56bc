-- The five order fact rows with the smallest order id.
{order_fact}
SELECT order_id, customer_id, sk_customer, order_date, order_status, total_amount
FROM ofact ORDER BY order_id LIMIT 5
