-- Chargebacks per reason and gateway with undated, late and inconsistent ones.
{payment_fact}
SELECT chargeback_reason, payment_gateway, count(*) AS chargebacks, sum(chargeback_amount)::DECIMAL(20,2) AS amount,
       count(*) FILTER (WHERE missing_chargeback_date_flag) AS undated,
       count(*) FILTER (WHERE long_chargeback_time_flag) AS late,
       count(*) FILTER (WHERE status_inconsistency_flag) AS inconsistent
FROM fact WHERE has_chargeback GROUP BY 1, 2
