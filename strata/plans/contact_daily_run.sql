-- row count of each contact table after one run over the whole source
WITH bronze AS (
  SELECT * FROM contact_source
  WHERE customer_id IS NOT NULL
    AND coalesce(regexp_full_match(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false)
), firsts AS (
  SELECT * FROM bronze
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_seq) = 1
), silver AS (
  SELECT * FROM firsts
  WHERE coalesce(length(phone) >= 10, false)
    AND coalesce(status IN ('active', 'inactive', 'pending'), false)
)
SELECT 'bronze_customer' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM bronze
UNION ALL SELECT 'silver_customer', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'silver_customer_quarantine', CAST(count(*) AS BIGINT) FROM bronze
  WHERE phone IS NULL OR status IS NULL OR status NOT IN ('active', 'inactive', 'pending')
UNION ALL SELECT 'gold_customer_current', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'gold_customer_history', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'gold_customer_by_state', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT state, status FROM silver)
