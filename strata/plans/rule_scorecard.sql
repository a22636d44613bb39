-- every named rule of both flows on the rows it sees
WITH c_bronze AS (
  SELECT * FROM contact_source
  WHERE customer_id IS NOT NULL
    AND coalesce(regexp_full_match(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false)
), c_first AS (
  SELECT * FROM c_bronze QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_seq) = 1
), s_bronze AS (
  SELECT * FROM sales_records WHERE customer_id IS NOT NULL AND country IS NOT NULL
), s_cand AS (
  SELECT
    coalesce(regexp_full_match(trim(email, ' '), '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false) AS e,
    coalesce(upper(trim(country, ' ')) IN ('US', 'GB', 'CA', 'AU', 'DE', 'FR', 'IT', 'ES'), false) AS c,
    coalesce(trim(customer_name, ' ') IS NOT NULL, false) AS n,
    coalesce(sales_amount >= 0, false) AS s
  FROM s_bronze
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, extracted_at DESC, record_id DESC) = 1
), c_src AS (
  SELECT customer_id IS NOT NULL AS k,
         coalesce(regexp_full_match(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false) AS e
  FROM contact_source
), c_sil AS (
  SELECT coalesce(length(phone) >= 10, false) AS p,
         coalesce(status IN ('active', 'inactive', 'pending'), false) AS st
  FROM c_first
), s_src AS (
  SELECT customer_id IS NOT NULL AS k, country IS NOT NULL AS c FROM sales_records
)
SELECT 'contact_bronze' AS dataset, 'valid_customer_id' AS rule, 'drop' AS action, CAST(count_if(k) AS BIGINT) AS passed, CAST(count_if(NOT k) AS BIGINT) AS failed FROM c_src
UNION ALL SELECT 'contact_bronze', 'valid_email_format', 'drop', count_if(e), count_if(NOT e) FROM c_src
UNION ALL SELECT 'contact_silver', 'valid_phone', 'drop', count_if(p), count_if(NOT p) FROM c_sil
UNION ALL SELECT 'contact_silver', 'valid_status', 'drop', count_if(st), count_if(NOT st) FROM c_sil
UNION ALL SELECT 'sales_bronze', 'valid_customer_id', 'drop', count_if(k), count_if(NOT k) FROM s_src
UNION ALL SELECT 'sales_bronze', 'valid_country', 'drop', count_if(c), count_if(NOT c) FROM s_src
UNION ALL SELECT 'sales_silver', 'valid_email_format', 'fail', count_if(e), count_if(NOT e) FROM s_cand
UNION ALL SELECT 'sales_silver', 'valid_country_code', 'drop', count_if(c), count_if(NOT c) FROM s_cand
UNION ALL SELECT 'sales_silver', 'has_customer_name', 'warn', count_if(n), count_if(NOT n) FROM s_cand
UNION ALL SELECT 'sales_silver', 'positive_sales', 'warn', count_if(s), count_if(NOT s) FROM s_cand
