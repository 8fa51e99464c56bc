-- Payment fact rows per status.
{payment_fact}
SELECT payment_status, count(*) AS row_count FROM fact GROUP BY payment_status
