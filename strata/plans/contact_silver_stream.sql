-- first-seen contact row per customer that passes the phone and status rules, cleansed
WITH bronze AS (
  SELECT * FROM contact_source
  WHERE customer_id IS NOT NULL AND coalesce(regexp_full_match(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false)
), firsts AS (
  SELECT * FROM bronze QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_seq) = 1
)
SELECT source_seq, customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       trim(upper(email), ' ') AS email, phone, status
FROM firsts
WHERE coalesce(length(phone) >= 10, false) AND coalesce(status IN ('active', 'inactive', 'pending'), false)
