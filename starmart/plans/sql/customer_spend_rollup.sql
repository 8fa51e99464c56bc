-- Reported orders and spend of each current customer against completed fact orders.
{order_fact},
c AS (
  SELECT TRY_CAST(customer_id AS INTEGER) AS cid,
         CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(created_at AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_matches(updated_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(updated_at AS TIMESTAMP) END AS uts,
         source_file,
         TRY_CAST(total_orders AS INTEGER) AS reported_orders,
         TRY_CAST(CAST(total_spent AS VARCHAR) AS DECIMAL(12,2)) AS spent0
  FROM customer_records),
cur AS (
  SELECT cid, reported_orders, spent0 AS spent FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cid
      ORDER BY ts DESC, uts DESC NULLS LAST, source_file DESC NULLS LAST, reported_orders DESC NULLS LAST,
               CASE WHEN spent0 >= 0 THEN spent0 END DESC NULLS LAST) AS rn
    FROM c WHERE cid IS NOT NULL AND ts IS NOT NULL)
  WHERE rn = 1),
done AS (
  SELECT customer_id, count(*) AS n, sum(total_amount) AS s FROM ofact WHERE order_status = 'completed' GROUP BY customer_id)
SELECT cur.cid AS customer_id, cur.reported_orders,
       CASE WHEN cur.spent >= 0 THEN cur.spent END AS reported_spent,
       coalesce(done.n, 0) AS fact_orders_count,
       coalesce(done.s, 0)::DECIMAL(20,2) AS fact_spent,
       (CASE WHEN cur.spent >= 0 THEN cur.spent END - coalesce(done.s, 0))::DECIMAL(20,2) AS spent_gap
FROM cur LEFT JOIN done ON cur.cid = done.customer_id
