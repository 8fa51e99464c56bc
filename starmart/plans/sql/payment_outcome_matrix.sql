-- Payment fact rows per pair of success and failure flags.
{payment_fact}
SELECT is_successful_payment, is_failed_payment, count(*) AS row_count FROM fact GROUP BY 1, 2
