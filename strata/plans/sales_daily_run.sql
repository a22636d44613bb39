-- published state and row count of each sales layer after one run from empty outputs
WITH bronze AS (
  SELECT * FROM sales_records WHERE customer_id IS NOT NULL AND country IS NOT NULL
), flagged AS (
  SELECT *,
    regexp_full_match(trim(email, ' '), '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$') AS email_valid,
    upper(trim(country, ' ')) IN ('US', 'GB', 'CA', 'AU', 'DE', 'FR', 'IT', 'ES') AS country_valid,
    upper(trim(country, ' ')) AS country_clean
  FROM bronze
), cand AS (
  SELECT * FROM flagged
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, extracted_at DESC, record_id DESC) = 1
), gate AS (
  SELECT count_if(NOT coalesce(email_valid, false)) = 0 AS ok FROM cand
), silver AS (
  SELECT * FROM cand WHERE coalesce(country_valid, false)
), counts AS (
  SELECT 'bronze_customer' AS layer, true AS gated, CAST(count(*) AS BIGINT) AS n FROM bronze
  UNION ALL SELECT 'silver_customer_rejects', true, count(*) FROM flagged WHERE (NOT email_valid) OR (NOT country_valid)
  UNION ALL SELECT 'silver_customer', false, count(*) FROM silver
  UNION ALL SELECT 'gold_customer_dim_type1', false, count(*) FROM silver
  UNION ALL SELECT 'gold_customer_dim_type2', false, count(*) FROM silver
  UNION ALL SELECT 'gold_country_sales', false, count(DISTINCT country_clean) FROM silver
  UNION ALL SELECT 'mv_country_sales', false, count(DISTINCT country_clean) FROM silver
)
SELECT layer, gated OR gate.ok AS published,
       CAST(CASE WHEN gated OR gate.ok THEN n ELSE 0 END AS BIGINT) AS row_count
FROM counts, gate
