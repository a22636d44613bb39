-- sales bronze rows with an invalid email or country and the first reason (record id and reason)
WITH bronze AS (
  SELECT * FROM sales_records WHERE customer_id IS NOT NULL AND country IS NOT NULL
), flagged AS (
  SELECT record_id,
    regexp_full_match(trim(email, ' '), '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$') AS email_valid,
    upper(trim(country, ' ')) IN ('US', 'GB', 'CA', 'AU', 'DE', 'FR', 'IT', 'ES') AS country_valid
  FROM bronze
)
SELECT record_id,
       CASE WHEN NOT email_valid THEN 'Invalid email' WHEN NOT country_valid THEN 'Invalid country' ELSE 'Other' END AS rejection_reason
FROM flagged
WHERE (NOT email_valid) OR (NOT country_valid)
