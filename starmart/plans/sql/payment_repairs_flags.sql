-- Repaired amounts, fee rate and score of each payment attempt, with its quality flags.
WITH p AS (SELECT DISTINCT * FROM payment_records),
d AS (
  SELECT payment_id, created_at, lower(trim(payment_status)) AS status,
         CAST(CAST(order_amount AS VARCHAR) AS DECIMAL(10,2)) AS amount,
         CAST(CAST(net_amount AS VARCHAR) AS DECIMAL(10,2)) AS net,
         CAST(CAST(transaction_fee AS VARCHAR) AS DECIMAL(10,2)) AS fee,
         CAST(CAST(chargeback_amount AS VARCHAR) AS DECIMAL(10,2)) AS cb,
         CAST(CAST(fraud_score AS VARCHAR) AS DECIMAL(10,2)) AS score,
         CAST(CAST(transaction_fee_rate AS VARCHAR) AS DECIMAL(6,4)) AS rate,
         CASE WHEN regexp_matches(payment_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(payment_date AS DATE) END AS pd,
         CASE WHEN regexp_matches(chargeback_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(chargeback_date AS DATE) END AS cd
  FROM p),
r AS (SELECT *, CASE WHEN cb < 0 THEN 0 ELSE cb END::DECIMAL(10,2) AS cb_fixed FROM d)
SELECT payment_id, created_at,
       CASE WHEN amount >= 0 THEN amount END AS order_amount,
       CASE WHEN net >= 0 THEN net END AS net_amount,
       CASE WHEN fee < 0 THEN 0 ELSE fee END::DECIMAL(10,2) AS transaction_fee,
       cb_fixed AS chargeback_amount,
       CASE WHEN score BETWEEN 0 AND 1 THEN score END AS fraud_score,
       CASE WHEN rate BETWEEN 0 AND 1 THEN rate END AS transaction_fee_rate,
       pd IS NULL AS missing_payment_date_flag,
       coalesce(cb_fixed > 0 AND cd IS NULL, false) AS missing_chargeback_date_flag,
       coalesce(cd - pd > 180, false) AS long_chargeback_time_flag,
       coalesce(net < 0, false) AS negative_net_amount_flag,
       coalesce(cb_fixed > 0 AND status IN ('success', 'failed'), false) AS status_inconsistency_flag
FROM r
