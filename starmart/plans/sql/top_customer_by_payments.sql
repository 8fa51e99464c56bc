-- The customer with most payment fact rows, ties to the smaller id.
{payment_fact}
SELECT customer_id, count(*) AS payment_count, 1 AS rank
FROM fact WHERE customer_id IS NOT NULL
GROUP BY customer_id ORDER BY payment_count DESC, customer_id LIMIT 1
