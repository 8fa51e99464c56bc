-- Fee rate, fee and net recomputed from method and amount.
WITH p AS (SELECT DISTINCT * FROM payment_records),
r AS (
  SELECT payment_id, lower(trim(payment_method)) AS payment_method,
         CASE lower(trim(payment_method))
           WHEN 'credit_card' THEN 0.029 WHEN 'debit_card' THEN 0.015 WHEN 'paypal' THEN 0.034
           WHEN 'apple_pay' THEN 0.026 WHEN 'google_pay' THEN 0.026 END::DECIMAL(6,4) AS fee_rate,
         CAST(CAST(order_amount AS VARCHAR) AS DECIMAL(12,2)) AS amount,
         CAST(CAST(transaction_fee AS VARCHAR) AS DECIMAL(12,2)) AS fee,
         CAST(CAST(net_amount AS VARCHAR) AS DECIMAL(12,2)) AS net
  FROM p)
SELECT payment_id, payment_method, fee_rate,
       round(amount * fee_rate, 2)::DECIMAL(12,2) AS computed_fee,
       round(amount - amount * fee_rate, 2)::DECIMAL(12,2) AS computed_net,
       coalesce(round(amount * fee_rate, 2) = fee AND round(amount - amount * fee_rate, 2) = net, false) AS fee_matches
FROM r
