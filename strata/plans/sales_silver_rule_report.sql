-- four silver rules on the latest row per customer of the sales bronze layer
WITH bronze AS (
  SELECT * FROM sales_records WHERE customer_id IS NOT NULL AND country IS NOT NULL
), cand AS (
  SELECT
    coalesce(regexp_full_match(trim(email, ' '), '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false) AS e,
    coalesce(upper(trim(country, ' ')) IN ('US', 'GB', 'CA', 'AU', 'DE', 'FR', 'IT', 'ES'), false) AS c,
    coalesce(trim(customer_name, ' ') IS NOT NULL, false) AS n,
    coalesce(sales_amount >= 0, false) AS s
  FROM bronze
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, extracted_at DESC, record_id DESC) = 1
)
SELECT 'valid_email_format' AS rule, 'fail' AS action, CAST(count_if(e) AS BIGINT) AS passed, CAST(count_if(NOT e) AS BIGINT) AS failed, count_if(NOT e) > 0 AS blocks_publish FROM cand
UNION ALL SELECT 'valid_country_code', 'drop', CAST(count_if(c) AS BIGINT), CAST(count_if(NOT c) AS BIGINT), false FROM cand
UNION ALL SELECT 'has_customer_name', 'warn', CAST(count_if(n) AS BIGINT), CAST(count_if(NOT n) AS BIGINT), false FROM cand
UNION ALL SELECT 'positive_sales', 'warn', CAST(count_if(s) AS BIGINT), CAST(count_if(NOT s) AS BIGINT), false FROM cand
