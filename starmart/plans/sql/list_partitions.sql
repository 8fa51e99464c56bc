-- Year and month partitions of the order fact with their row counts.
{order_fact}
SELECT order_year, order_month, count(*) AS row_count FROM ofact GROUP BY 1, 2
