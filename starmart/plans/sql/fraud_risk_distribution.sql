-- Payments, chargebacks and chargeback rate per gateway and risk level.
{payment_fact}
SELECT payment_gateway, fraud_risk_level, count(*) AS payments,
       count(*) FILTER (WHERE has_chargeback) AS chargebacks,
       CAST(count(*) FILTER (WHERE has_chargeback) AS DOUBLE) / count(*) AS chargeback_rate
FROM fact GROUP BY 1, 2
