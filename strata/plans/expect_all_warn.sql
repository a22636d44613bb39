-- four warning rules counted on every sales row
WITH f AS (
  SELECT
    coalesce(customer_name IS NOT NULL, false) AS has_customer_name,
    coalesce(sales_amount >= 0, false) AS positive_sales,
    coalesce(regexp_full_match(trim(email, ' '), '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false) AS valid_email_format,
    coalesce(upper(trim(country, ' ')) IN ('US', 'GB', 'CA', 'AU', 'DE', 'FR', 'IT', 'ES'), false) AS valid_country_code
  FROM sales_records
)
SELECT 'has_customer_name' AS rule, 'warn' AS action, CAST(count_if(has_customer_name) AS BIGINT) AS passed, CAST(count_if(NOT has_customer_name) AS BIGINT) AS failed FROM f
UNION ALL SELECT 'positive_sales', 'warn', CAST(count_if(positive_sales) AS BIGINT), CAST(count_if(NOT positive_sales) AS BIGINT) FROM f
UNION ALL SELECT 'valid_email_format', 'warn', CAST(count_if(valid_email_format) AS BIGINT), CAST(count_if(NOT valid_email_format) AS BIGINT) FROM f
UNION ALL SELECT 'valid_country_code', 'warn', CAST(count_if(valid_country_code) AS BIGINT), CAST(count_if(NOT valid_country_code) AS BIGINT) FROM f
