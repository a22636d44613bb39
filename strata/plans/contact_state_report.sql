-- customers per state and status in contact silver
WITH bronze AS (
  SELECT * FROM contact_source
  WHERE customer_id IS NOT NULL AND coalesce(regexp_full_match(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false)
), firsts AS (
  SELECT * FROM bronze QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_seq) = 1
), silver AS (
  SELECT * FROM firsts
  WHERE coalesce(length(phone) >= 10, false) AND coalesce(status IN ('active', 'inactive', 'pending'), false)
)
SELECT state, status, CAST(count(*) AS BIGINT) AS customer_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM silver GROUP BY state, status
