-- row count of each sales layer
WITH bronze AS (
  SELECT * FROM sales_records WHERE customer_id IS NOT NULL AND country IS NOT NULL
), flagged AS (
  SELECT *,
    regexp_full_match(trim(email, ' '), '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$') AS email_valid,
    upper(trim(country, ' ')) IN ('US', 'GB', 'CA', 'AU', 'DE', 'FR', 'IT', 'ES') AS country_valid
  FROM bronze
), cand AS (
  SELECT * FROM flagged
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, extracted_at DESC, record_id DESC) = 1
)
SELECT 'source' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM sales_records
UNION ALL SELECT 'bronze', CAST(count(*) AS BIGINT) FROM bronze
UNION ALL SELECT 'rejects', CAST(count(*) AS BIGINT) FROM flagged WHERE (NOT email_valid) OR (NOT country_valid)
UNION ALL SELECT 'silver_candidates', CAST(count(*) AS BIGINT) FROM cand
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM cand WHERE coalesce(country_valid, false)
