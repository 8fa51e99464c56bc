-- Fees and effective fee rate of successful payments per gateway and method.
{payment_fact}
SELECT payment_gateway, payment_method, count(*) AS payments,
       sum(order_amount)::DECIMAL(20,2) AS amount, sum(transaction_fee)::DECIMAL(20,2) AS fees,
       CASE WHEN sum(order_amount) <> 0 THEN CAST(sum(transaction_fee) AS DOUBLE) / CAST(sum(order_amount) AS DOUBLE) END AS effective_rate
FROM fact WHERE is_successful_payment GROUP BY 1, 2
