-- latest row per customer with valid country, with its flags
WITH bronze AS (
  SELECT * FROM sales_records WHERE customer_id IS NOT NULL AND country IS NOT NULL
), cand AS (
  SELECT record_id, customer_id,
    regexp_full_match(trim(email, ' '), '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$') AS email_valid,
    upper(trim(country, ' ')) IN ('US', 'GB', 'CA', 'AU', 'DE', 'FR', 'IT', 'ES') AS country_valid
  FROM bronze
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, extracted_at DESC, record_id DESC) = 1
)
SELECT record_id, customer_id, email_valid, country_valid FROM cand WHERE coalesce(country_valid, false)
