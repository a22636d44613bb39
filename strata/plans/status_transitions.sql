-- moves between stays in one status, resends within 72 hours left out
WITH named AS (
  SELECT *, nullif(lower(trim(status, ' ')), '') AS state_now FROM contact_source WHERE customer_id IS NOT NULL
), news AS (
  SELECT * FROM named n WHERE state_now IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM contact_source e
    WHERE e.customer_id = n.customer_id AND e.source_seq < n.source_seq
      AND e.appended_at BETWEEN n.appended_at - INTERVAL 72 HOUR AND n.appended_at
      AND e.first_name IS NOT DISTINCT FROM n.first_name AND e.last_name IS NOT DISTINCT FROM n.last_name
      AND e.email IS NOT DISTINCT FROM n.email AND e.phone IS NOT DISTINCT FROM n.phone
      AND e.address IS NOT DISTINCT FROM n.address AND e.city IS NOT DISTINCT FROM n.city
      AND e.state IS NOT DISTINCT FROM n.state AND e.zip_code IS NOT DISTINCT FROM n.zip_code
      AND e.status IS NOT DISTINCT FROM n.status AND e.registration_date IS NOT DISTINCT FROM n.registration_date)
), stays AS (
  SELECT customer_id, source_seq, appended_at, state_now FROM news
  QUALIFY state_now IS DISTINCT FROM lag(state_now) OVER (PARTITION BY customer_id ORDER BY source_seq)
), moves AS (
  SELECT customer_id, state_now AS to_status, lag(state_now) OVER w AS from_status,
         epoch_us(appended_at) - epoch_us(lag(appended_at) OVER w) AS micros
  FROM stays WINDOW w AS (PARTITION BY customer_id ORDER BY source_seq)
)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT customer_id) AS BIGINT) AS clients,
       CAST(sum(micros) AS DOUBLE) / count(*) / 86400000000.0 AS average_days
FROM moves WHERE from_status IS NOT NULL GROUP BY 1, 2
