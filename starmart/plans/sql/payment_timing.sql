-- Payment timestamp from an exact date and time of day, and chargeback delay in days.
WITH p AS (SELECT DISTINCT * FROM payment_records),
d AS (
  SELECT payment_id, created_at, payment_date, payment_time,
         CASE WHEN regexp_matches(payment_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(payment_date AS DATE) END AS pd,
         CASE WHEN regexp_matches(chargeback_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(chargeback_date AS DATE) END AS cd
  FROM p)
SELECT payment_id, created_at,
       CASE WHEN pd IS NOT NULL AND regexp_matches(payment_time, '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$')
            THEN try_cast(payment_date || ' ' || payment_time AS TIMESTAMP) END AS payment_timestamp,
       CAST(cd - pd AS INTEGER) AS chargeback_time_days
FROM d
