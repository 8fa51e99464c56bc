-- Lead times and late shares per shipping method and order month.
{order_fact}
SELECT shipping_method, order_year, order_month, count(*) AS orders,
       count(fulfillment_time_days) AS fulfilled,
       CAST(avg(fulfillment_time_days) AS DOUBLE) AS avg_fulfillment_days,
       CAST(avg(delivery_time_days) AS DOUBLE) AS avg_delivery_days,
       count(*) FILTER (WHERE long_fulfillment_flag) AS long_fulfillment,
       count(*) FILTER (WHERE long_delivery_flag) AS long_delivery,
       count(*) FILTER (WHERE missing_delivery_flag) AS missing_delivery
FROM ofact GROUP BY 1, 2, 3
