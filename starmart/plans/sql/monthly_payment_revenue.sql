-- Successful payment amounts per month and currency.
{payment_fact}
SELECT payment_year, payment_month, currency_code, count(*) AS payments,
       sum(order_amount)::DECIMAL(20,2) AS gross, sum(transaction_fee)::DECIMAL(20,2) AS fees,
       sum(net_amount)::DECIMAL(20,2) AS net, sum(chargeback_amount)::DECIMAL(20,2) AS chargebacks
FROM fact WHERE is_successful_payment GROUP BY 1, 2, 3
